SELECT channel, round(total_spend * 0.0000001, 2)::DOUBLE AS spend_cr, roi, budget_share_pct,
       sum(budget_share_pct::DECIMAL(4, 1)) OVER (ORDER BY roi NULLS LAST)::DOUBLE AS cum_budget_share_pct
FROM marketing_roi
