SELECT r.portfolio_id, r.row_id, r.row_pos,
       coalesce(r.row_no, 0) AS row_no, coalesce(r.indent, 0) AS indent, r.parent_id,
       max(shown_text) FILTER (title = 'Claim / Task Name') AS task_name,
       max(shown_text) FILTER (title = 'Record #*') AS claim_id,
       max(shown_text) FILTER (title = 'Site*') AS site,
       max(shown_text) FILTER (title = 'Technology*') AS technology,
       max(shown_text) FILTER (title = 'Est. Repair/Restart Cost*') AS cost_text,
       max(shown_text) FILTER (title = 'Downtime (hr)*') AS downtime_text,
       max(shown_text) FILTER (title = 'Task Status') AS task_status,
       max(shown_text) FILTER (title = 'Owner') AS task_owner,
       max(shown_text) FILTER (title = 'Due Date') AS due_text
FROM snapshot_rows r LEFT JOIN snapshot_cells c USING (snapshot_id, row_id)
WHERE r.is_current AND r.sheet_name = 'Claim Tracker'
GROUP BY ALL
