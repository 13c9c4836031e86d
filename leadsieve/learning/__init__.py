"""Models that infer missing data: activity groups, categories, incomes and seasonality."""
