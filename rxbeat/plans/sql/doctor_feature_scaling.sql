WITH doctors AS (SELECT doctor_id, territory_id, patient_panel_size::BIGINT AS panel, ttm_units FROM doctor_activity)
SELECT doctor_id, territory_id,
       CASE WHEN panel IS NOT NULL
           THEN coalesce((panel - min(panel) OVER ()) / nullif(max(panel) OVER () - min(panel) OVER (), 0), 0.5)
       END AS panel_minmax,
       CASE
           WHEN min(panel) OVER () < max(panel) OVER () THEN (panel - avg(panel) OVER ()) / stddev_pop(panel) OVER ()
           WHEN panel IS NOT NULL THEN 0
       END AS panel_z,
       ttm_units,
       CASE
           WHEN min(ttm_units) OVER patch < max(ttm_units) OVER patch
           THEN (ttm_units - avg(ttm_units) OVER patch) / stddev_samp(ttm_units) OVER patch
           ELSE 0
       END AS units_z_in_territory
FROM doctors
WINDOW patch AS (PARTITION BY territory_id)
