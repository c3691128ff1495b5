-- Declared badge columns.
select id, user_id, "date" from badges
