SELECT *, ln(1 + price) AS log_price FROM ({{select_features}})
