-- Declared comment columns.
select id, post_id, creation_date from comments
