-- uses: high_watermark
SELECT * FROM savings_transaction
WHERE updated_at > (SELECT watermark FROM high_watermark WHERE dataset = 'savings_transaction')
