-- A stored car is an insert before all changes. What counts is each car's last life, if an insert began it.
WITH feed AS (
    SELECT * RENAME (updated_at AS changed_at), 0 AS phase, 'insert' AS change_kind FROM cars
    UNION ALL BY NAME
    SELECT DISTINCT *, 1 AS phase FROM car_changes WHERE change_kind IN ('insert', 'update', 'delete')),
lives AS (
    SELECT *, row_number() OVER in_order AS step, sum((change_kind <> 'update')::INTEGER) OVER in_order AS life
    FROM feed WINDOW in_order AS (PARTITION BY car_id ORDER BY phase, changed_at, change_id)),
last_life AS (SELECT * FROM lives QUALIFY life = max(life) OVER (PARTITION BY car_id))
SELECT car_id,
       arg_max(COLUMNS(* EXCLUDE (car_id, changed_at, phase, change_kind, change_id, received_at, step, life)), step),
       arg_max(changed_at, step) AS updated_at
FROM last_life
GROUP BY car_id
HAVING bool_or(change_kind = 'insert')
