-- The final rows of all seven raw tables.
SELECT table_name, row_key, time_text, response_id FROM loaded_rows
