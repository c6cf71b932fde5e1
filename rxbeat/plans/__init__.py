"""Planning outputs: segmentation, scoring, call and territory plans, and growth lever valuation."""
