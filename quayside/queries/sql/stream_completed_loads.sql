SELECT arrival_id, load_id, repository, id FROM issue_versions
WHERE load_id IN (SELECT load_id FROM load_log WHERE status = 0)
