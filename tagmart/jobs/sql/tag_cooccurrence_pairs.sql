-- Distinct questions per unordered pair of different tags seen on one row.
with s as (
    select id as question_id, list_distinct(list_filter(string_split(lower(tags), '|'), lambda x: x <> '')) as tagset
    from posts_questions where tags is not null
),
t as (select question_id, unnest(tagset) as tag from s)
select a.tag as tag_a, b.tag as tag_b, count(distinct a.question_id) as questions
from t a join t b on a.question_id = b.question_id
join s on s.question_id = a.question_id
where a.tag < b.tag
  and list_contains(s.tagset, a.tag) and list_contains(s.tagset, b.tag)
group by 1, 2
