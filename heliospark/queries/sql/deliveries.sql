-- The objects of accepted responses.
SELECT response_objects.*, feed
FROM response_objects JOIN validate_feed_responses USING (response_id)
WHERE verdict = 'accepted'
