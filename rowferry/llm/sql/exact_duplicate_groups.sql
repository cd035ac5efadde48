WITH normalised AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT
    doc_id,
    max(doc_id) OVER equals AS keep_id,
    count(*) OVER equals AS group_size,
    doc_id = max(doc_id) OVER equals AS kept,
    sha256(text) AS text_sha256
FROM normalised
WINDOW equals AS (PARTITION BY text)
