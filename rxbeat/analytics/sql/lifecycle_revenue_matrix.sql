WITH stages AS (
    SELECT month_id,
           sum(if(lifecycle_stage = 'Decline', revenue, 0)) / 1e7 AS decline_cr,
           sum(if(lifecycle_stage = 'Mature', revenue, 0)) / 1e7 AS mature_cr,
           sum(if(lifecycle_stage = 'Growth', revenue, 0)) / 1e7 AS growth_cr,
           sum(if(lifecycle_stage = 'Launch', revenue, 0)) / 1e7 AS launch_cr
    FROM clean_prescriptions JOIN dim_product USING (product_id)
    GROUP BY month_id
)
SELECT month_id, decline_cr, mature_cr, growth_cr, launch_cr FROM closed_months LEFT JOIN stages USING (month_id)
