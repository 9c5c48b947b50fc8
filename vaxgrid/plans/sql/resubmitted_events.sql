WITH {current_documents}
, ev AS (
  SELECT doc->>'formSubmissionId' AS form_submission_id, doc->>'_id' AS event_id,
         TRY_CAST(doc->>'serverVersion' AS BIGINT) AS sv
  FROM cur WHERE doc->>'type' = 'Event' AND doc->>'formSubmissionId' IS NOT NULL
)
SELECT form_submission_id, count(DISTINCT event_id) AS copies, list_sort(list(DISTINCT event_id)) AS event_ids,
       arg_max_null(event_id, (coalesce(sv, -9223372036854775808), event_id)) AS kept_event_id
FROM ev GROUP BY 1 HAVING count(DISTINCT event_id) >= 2
