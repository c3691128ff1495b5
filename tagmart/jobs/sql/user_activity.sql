-- What each user has contributed and earned.
with latest as (select * from posts_questions qualify row_number() over (partition by id order by last_activity_date desc) = 1),
answers as (select * from posts_answers qualify row_number() over (partition by id) = 1),
remarks as (select * from comments qualify row_number() over (partition by id) = 1),
contributions as (
    select 'question' as kind, owner_user_id as user_id, creation_date, score from latest
    union all select 'answer', owner_user_id, creation_date, score from answers
    union all select 'comment', user_id, creation_date, null from remarks
),
done as (
    select user_id, count(*) filter (where kind = 'question') as questions, count(*) filter (where kind = 'answer') as answers,
           count(*) filter (where kind = 'comment') as comments, sum(score) as score, max(creation_date) as last
    from contributions group by 1
),
accepted as (
    select a.owner_user_id as user_id, count(*) as n from answers a join latest q on q.id = a.parent_id and q.accepted_answer_id = a.id
    group by 1
),
medals as (
    select user_id, count(*) filter (where class = 1) as gold, count(*) filter (where class = 2) as silver,
           count(*) filter (where class = 3) as bronze from badges group by 1
)
select u.id as user_id, u.reputation, coalesce(d.questions, 0) as questions_asked, coalesce(d.answers, 0) as answers_given,
       coalesce(a.n, 0) as answers_accepted, coalesce(d.score, 0) as post_score, coalesce(d.comments, 0) as comments_written,
       coalesce(m.gold, 0) as gold_badges, coalesce(m.silver, 0) as silver_badges, coalesce(m.bronze, 0) as bronze_badges,
       d.last as last_contribution
from users u left join done d on d.user_id = u.id left join accepted a on a.user_id = u.id left join medals m on m.user_id = u.id
