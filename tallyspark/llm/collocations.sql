-- The 2000 strongest phrases of each language, by listing the phrases of every length on their own.
with pieces as (
    select coalesce(lang, 'und') as lang, row_number() over () as piece, words
    from (
        select lang, unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) as part
        from documents
    ), lateral (select regexp_extract_all(part, '[^\x20\x09]+') as words)
),
starts as (select lang, words, unnest(range(1, len(words) + 1)) as i from pieces),
windows as (
    select lang, words, i, unnest(range(1, least(4, len(words) - i + 1) + 1)) as k from starts
),
counts as (
    select lang, k, array_to_string(words[i : i + k - 1], ' ') as phrase, count(*) as a from windows group by all
),
phrases as (select *, string_split(phrase, ' ') as w from counts where k > 1 and a >= 30),
cuts as (select *, unnest(range(1, k)) as cut from phrases),
parts as (
    select *, array_to_string(w[1 : cut], ' ') as head, array_to_string(w[cut + 1 :], ' ') as tail from cuts
),
weakest as (
    select p.lang, p.phrase, p.a, l.a as l, r.a as r, (p.a::hugeint * 2000000) // (l.a + r.a) as score
    from parts p
    join counts l on l.lang = p.lang and l.phrase = p.head
    join counts r on r.lang = p.lang and r.phrase = p.tail
    qualify row_number() over (partition by p.lang, p.phrase order by score, cut) = 1
),
sizes as (select *, unnest(range(2, k)) as size from phrases),
inner_parts as (select *, unnest(range(1, k - size + 2)) as i from sizes),
covered as (
    select lang, array_to_string(w[i : i + size - 1], ' ') as phrase, max(a) as longer from inner_parts group by all
),
kept as (
    select w.* from weakest w left join covered c using (lang, phrase)
    where c.longer is null or 100 * c.longer < 80 * w.a
),
ranked as (
    select *, row_number() over (partition by lang order by score desc, a desc, phrase) as rank from kept
)
select lang, rank, phrase, a, l, r, n, score::bigint as score
from ranked join (select lang, sum(a)::bigint as n from counts where k = 1 group by lang) using (lang)
where rank <= 2000
