-- uses: inspected_documents, high_watermark
SELECT place AS line_id, user_id, stamp AS last_updated_at
FROM inspected_documents
WHERE origin = 'export' AND user_id IS NOT NULL
    AND stamp > (SELECT watermark FROM high_watermark WHERE dataset = 'users')
