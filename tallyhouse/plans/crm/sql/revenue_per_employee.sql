SELECT account, sector, revenue::DOUBLE / nullif(employees, 0) AS revenue_per_employee
FROM accounts
