-- Configured markets that have a condition id, with the tokens of their
-- Yes and No outcomes.
SELECT slug, label, condition_id, question,
       token_ids[list_position(outcomes, 'Yes')] AS yes_token_id,
       token_ids[list_position(outcomes, 'No')] AS no_token_id
FROM event_markets
WHERE condition_id IS NOT NULL
