SELECT deciles_improved, count(*) AS doctors FROM doctor_decile_moves GROUP BY deciles_improved
