-- Answers, comments and votes by the age of their question.
with latest as (select * from posts_questions qualify row_number() over (partition by id order by last_activity_date desc) = 1),
questions as (select id, cast(creation_date as date) as asked, len(string_split(tags, '|')) as tag_count from latest),
events as (
    select distinct 'answer' as kind, id, parent_id as post_id, cast(creation_date as date) as day from posts_answers
    union all select distinct 'comment', id, post_id, cast(creation_date as date) from comments
    union all select distinct case vote_type_id when 2 then 'up' else 'down' end, id, post_id, cast(creation_date as date)
    from votes where vote_type_id in (2, 3)
),
by_age as (
    select tag_count, day - asked as age_days, count(*) filter (where kind = 'answer') as answers,
           count(*) filter (where kind = 'comment') as comments, count(*) filter (where kind = 'up') as up_votes,
           count(*) filter (where kind = 'down') as down_votes
    from events join questions on questions.id = post_id group by 1, 2
),
asked as (select tag_count, count(*) as n from questions group by 1)
select b.*, (sum(up_votes + down_votes) over (partition by b.tag_count order by age_days))::double / n as votes_per_question
from by_age b join asked a on a.tag_count is not distinct from b.tag_count
