-- The source transactions that are not soft-deleted, with their side read leniently.
SELECT *, lower(trim(side, ' ')) AS direction FROM savings_transaction WHERE deleted_at IS NULL
