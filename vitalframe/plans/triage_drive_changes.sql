-- Process or ignore each file-change notice, by its exact resource state.
SELECT request_id,
       CASE WHEN resource_state = 'update' THEN 'process' ELSE 'ignore' END AS action,
       CASE WHEN resource_state = 'update' THEN NULL
            WHEN resource_state IS NULL OR resource_state = '' OR resource_state = 'sync' THEN 'sync event'
            ELSE 'state=' || resource_state END AS reason
FROM push_requests WHERE endpoint = '/webhook'
