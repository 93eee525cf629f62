SELECT customer, churned AS in_checkpoint, churned AS in_topic, 'right' AS finding FROM statuses
