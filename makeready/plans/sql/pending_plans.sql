-- The press plan rows of the orders that have no completed one.
SELECT * FROM prepare_plans ANTI JOIN completed_plans USING (order_id, stage) WHERE stage = 201
