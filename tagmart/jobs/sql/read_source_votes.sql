-- Declared vote columns.
select id, post_id from votes
