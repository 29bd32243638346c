-- uses: load_incremental_customers
-- Applying the append per micro-batch of the batch stream.
SELECT * FROM load_incremental_customers
