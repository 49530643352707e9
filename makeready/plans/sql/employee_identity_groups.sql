WITH RECURSIVE pairs AS (
    SELECT employee_id, employee, count(*) AS entries
    FROM prepare_entries WHERE employee_id IS NOT NULL AND employee IS NOT NULL GROUP BY ALL
), reach AS (
    SELECT employee_id, employee_id AS reached FROM pairs
    UNION
    SELECT r.employee_id, b.employee_id
    FROM reach r JOIN pairs a ON a.employee_id = r.reached JOIN pairs b ON b.employee = a.employee
), grouped AS (
    SELECT employee_id, min(reached) AS group_id FROM reach GROUP BY employee_id
)
SELECT *, count(DISTINCT employee_id) OVER (PARTITION BY group_id) AS group_numbers,
       count(DISTINCT employee) OVER (PARTITION BY group_id) AS group_names
FROM pairs JOIN grouped USING (employee_id)
