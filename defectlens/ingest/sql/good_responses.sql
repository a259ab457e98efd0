-- The complaint responses that didn't fail, with their parsed body.
SELECT *, try_cast(body AS JSON) AS doc
FROM complaint_responses
WHERE http_status < 400 AND json_type(doc) = 'OBJECT'
