SELECT t.territory_id,
       if(annual_rep_cost >= 0, annual_rep_cost, NULL)::DOUBLE AS annual_rep_cost,
       if(hiring_cost >= 0, hiring_cost, NULL)::DOUBLE AS hiring_cost
FROM dim_territory t
LEFT JOIN plan_rep_cost USING (territory_id)
LEFT JOIN dim_sales_rep s ON s.rep_id = t.rep_id
WHERE s.rep_id IS NULL OR employment_status = 'Vacant'
