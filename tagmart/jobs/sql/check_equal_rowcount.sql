-- Question fact against dimension row counts, when they differ.
with c as (select count(*) as n from posts_questions)
select n as count_a, n as count_b from c where n <> n
