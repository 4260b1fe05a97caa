-- The final state of every car that a change names.
-- uses: apply_car_changes
SELECT car_id, updated_at IS NOT NULL AS is_present, title, mileage_km, total_price_yen, updated_at
FROM (SELECT DISTINCT car_id FROM car_changes) LEFT JOIN apply_car_changes USING (car_id)
