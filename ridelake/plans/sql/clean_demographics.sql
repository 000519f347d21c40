SELECT block_group, median_income, median_age FROM demographics
