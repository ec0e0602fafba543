WITH completed AS (SELECT load_id FROM load_log WHERE status = 0),
remaining AS (
    SELECT * FROM usable_issues SEMI JOIN completed USING (load_id)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, arrival_id DESC) = 1
)
SELECT id, gone.arrival_id AS removed_arrival_id, gone.load_id AS removed_load_id,
       remaining.arrival_id AS restored_arrival_id, remaining.updated_at AS restored_updated_at,
       if(remaining.arrival_id IS NULL, 'vanished', 'restored') AS action
FROM (SELECT * FROM latest_issues ANTI JOIN completed USING (load_id)) gone LEFT JOIN remaining USING (id)
