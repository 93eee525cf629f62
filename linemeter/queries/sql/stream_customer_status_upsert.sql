SELECT customer, churned, status_ts FROM statuses
