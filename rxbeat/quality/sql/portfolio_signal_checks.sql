WITH stages AS (
    SELECT lifecycle_stage,
           100 * (sum(if(is_ttm, revenue, 0)) - sum(if(month_no <= 12, revenue, 0)))
               / nullif(sum(if(month_no <= 12, revenue, 0)), 0) AS growth
    FROM clean_prescriptions JOIN closed_months USING (month_id) JOIN dim_product USING (product_id)
    GROUP BY ROLLUP (lifecycle_stage)
), figures AS (
    SELECT (SELECT growth FROM stages WHERE lifecycle_stage IS NULL) AS portfolio_pct,
           (SELECT growth FROM stages WHERE lifecycle_stage = 'Decline') AS decline_pct,
           (SELECT growth FROM stages WHERE lifecycle_stage = 'Growth') AS growth_pct,
           (SELECT roi FROM channel_roi WHERE channel = 'Print & Conferences') AS print_roi,
           (SELECT roi FROM channel_roi WHERE channel = 'Digital & CME') AS digital_roi,
           (SELECT budget_share_pct FROM channel_roi WHERE channel = 'Print & Conferences') AS print_share_pct
)
SELECT portfolio_pct, decline_pct, growth_pct,
       coalesce(portfolio_pct > -8 AND portfolio_pct < 4 AND decline_pct < -10 AND growth_pct > 15, false)
           AS brands_diverge,
       print_roi, digital_roi, print_share_pct,
       coalesce(print_roi < 1 AND digital_roi > 2 AND print_share_pct > 25, false) AS spend_skewed
FROM figures
