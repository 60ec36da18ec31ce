SELECT doc_id, translate(run, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word
FROM documents, unnest(regexp_extract_all(text, '[A-Za-z\x{C0}-\x{FF}]+')) AS found(run)
