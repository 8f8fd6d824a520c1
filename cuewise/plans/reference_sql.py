"""DuckDB SQL stating what the queries return, written independently of the Spark plans.

Each constant is a single DuckDB query over views named after the tables (``utterances``,
``dialogues``, ``speakers``, the ``*_records`` tables, ``events``, ``documents``,
``labels``). The tests run both sides and compare the rows. The SQL follows the row-by-row
definitions (windows over whole groups, ordered string aggregates), not the Spark plans.

DuckDB lower-cases 'İ' to 'i' while the JVM's locale-free mapping gives 'i' followed by a
combining dot above (U+0307); ``_LOWER`` applies the latter so both sides agree.
"""

from __future__ import annotations


def _lower(x: str) -> str:
    return f"lower(replace({x}, 'İ', 'i' || chr(775)))"


def _draw(salt: str, key: str) -> str:
    return (f"(('0x' || substr(md5('{salt}:42:' || {key}), 1, 8))::BIGINT::DOUBLE "
            f"/ 4294967296.0::DOUBLE)")


def _ordinal(x: str) -> str:
    return (f"(CASE WHEN NOT starts_with({x}, 'L') THEN 0::BIGINT "
            f"WHEN regexp_full_match(substr({x}, 2), '[0-9]+') THEN TRY_CAST(substr({x}, 2) AS BIGINT) "
            f"ELSE NULL END)")


def _pair_key(m: str = "movie_id", a: str = "speaker1_id", b: str = "speaker2_id") -> str:
    return f"({m} || '-' || least({a}, {b}) || '-' || greatest({a}, {b}))"


def _code(g1: str, g2: str) -> str:
    return (f"(CASE WHEN {g2} = '?' THEN {g1} || {g2} WHEN {g1} = '?' THEN {g2} || {g1} "
            f"ELSE least({g1}, {g2}) || greatest({g1}, {g2}) END)")


def _corpus_ctes(phrase: str = "i love you", gender_expr: str = "gender",
                 dialogue_units: bool = False, utterances: str = "utterances",
                 dialogues: str = "dialogues", speakers: str = "speakers") -> str:
    """CTEs: ex (exploded ids), jt (joined text), merged, g (genders), pt (working table)."""
    source = f"(SELECT DISTINCT * FROM {dialogues})" if dialogue_units else dialogues
    ex = f"""
ex AS (
  SELECT speaker1_id, speaker2_id, movie_id, line_ids_raw, unnest(l) AS line_id,
         generate_subscripts(l, 1)::BIGINT AS item_pos
  FROM (SELECT *, string_split(translate(line_ids_raw, '[]'' ', ''), ',') AS l FROM {source})
),
jt AS (
  SELECT e.speaker1_id, e.speaker2_id, e.movie_id, e.line_ids_raw, e.item_pos, e.line_id,
         {_ordinal('e.line_id')} AS line_no, coalesce(u.text, '') AS text
  FROM ex e JOIN {utterances} u ON u.line_id = e.line_id
),"""
    if not dialogue_units:
        merged = """
merged AS (
  SELECT line_no,
    first(movie_id ORDER BY movie_id, speaker1_id, speaker2_id, line_id, text) AS movie_id,
    first(speaker1_id ORDER BY movie_id, speaker1_id, speaker2_id, line_id, text) AS speaker1_id,
    first(speaker2_id ORDER BY movie_id, speaker1_id, speaker2_id, line_id, text) AS speaker2_id,
    string_agg(line_id, ',' ORDER BY movie_id, speaker1_id, speaker2_id, line_id, text) AS line_ids,
    string_agg(text, ',' ORDER BY movie_id, speaker1_id, speaker2_id, line_id, text) AS text,
    count(*)::BIGINT AS n_members
  FROM jt WHERE line_no IS NOT NULL GROUP BY line_no
),"""
    else:
        merged = """
merged AS (
  SELECT min(line_no) AS line_no, movie_id, speaker1_id, speaker2_id,
    string_agg(line_id, ',' ORDER BY item_pos, text) AS line_ids,
    string_agg(text, ',' ORDER BY item_pos, text) AS text, count(*)::BIGINT AS n_members
  FROM jt GROUP BY speaker1_id, speaker2_id, movie_id, line_ids_raw
),"""
    return ex + merged + f"""
g AS (SELECT speaker_id, coalesce({gender_expr}, '?') AS g FROM {speakers}),
pt AS (
  SELECT {_pair_key('m.movie_id', 'm.speaker1_id', 'm.speaker2_id')} AS pair_key, m.movie_id,
         m.speaker1_id, m.speaker2_id, m.line_ids, m.line_no, m.text, g1.g AS gender1,
         g2.g AS gender2, {_code('g1.g', 'g2.g')} AS gender_pair,
         contains({_lower('m.text')}, '{phrase}') AS is_trigger
  FROM merged m JOIN g g1 ON g1.speaker_id = m.speaker1_id JOIN g g2 ON g2.speaker_id = m.speaker2_id
)"""


def _sequence_ctes(lookback: int = 5, order: str = "line_no") -> str:
    """CTEs over pt: fm, num, fp (per pair), anc (kept pairs), ctx, evid, examples, kept, dataset."""
    return f""",
fm AS (SELECT * FROM pt WHERE gender_pair = 'fm'),
num AS (
  SELECT *, row_number() OVER (PARTITION BY pair_key ORDER BY {order})::BIGINT AS pos,
         count(*) OVER (PARTITION BY pair_key)::BIGINT AS n
  FROM fm
),
fp AS (
  SELECT pair_key, any_value(n) AS n_lines, min(pos) FILTER (WHERE is_trigger) AS first_pos,
         count(*) FILTER (WHERE is_trigger)::BIGINT AS n_triggers
  FROM num GROUP BY pair_key
),
anc AS (
  SELECT pair_key, n_lines, first_pos, first_pos IS NOT NULL AS label,
         CASE WHEN first_pos IS NOT NULL THEN first_pos - 1
              ELSE floor({_draw('anchor', 'pair_key')} * n_lines)::BIGINT + 1 END AS anchor_pos
  FROM fp WHERE first_pos IS NULL OR first_pos > 1
),
ctx AS (
  SELECT num.pair_key, num.pos, num.line_ids, num.text
  FROM num JOIN anc USING (pair_key)
  WHERE num.pos BETWEEN anc.anchor_pos - {lookback} AND anc.anchor_pos
),
evid AS (
  SELECT num.pair_key, '(' || num.line_no || ') ' || num.text AS evidence
  FROM num JOIN anc USING (pair_key) WHERE num.pos = anc.first_pos
),
examples AS (
  SELECT anc.pair_key, anc.label, coalesce(any_value(evid.evidence), '') AS evidence,
         string_agg(ctx.line_ids, ' | ' ORDER BY ctx.pos DESC) AS context_ids,
         string_agg(ctx.text, ' | ' ORDER BY ctx.pos DESC) AS context_text,
         count(*)::BIGINT AS context_len
  FROM anc JOIN ctx USING (pair_key) LEFT JOIN evid USING (pair_key)
  GROUP BY anc.pair_key, anc.label
),
counts AS (
  SELECT count(*) FILTER (WHERE label) AS p, count(*) FILTER (WHERE NOT label) AS q FROM examples
),
kept AS (
  SELECT e.* FROM examples e, counts c
  WHERE e.label OR c.p >= c.q OR {_draw('keep', 'e.pair_key')} < c.p::DOUBLE / c.q::DOUBLE
),
dataset AS (
  SELECT CASE WHEN label THEN 'pre_love' ELSE 'neutral' END AS target, pair_key,
         replace(evidence, ',', ' ') AS evidence, context_ids,
         replace(context_text, ',', ' ') AS context_text
  FROM kept
)"""


_BASE = "WITH " + _corpus_ctes() + _sequence_ctes()


def _q(select: str, base: str = _BASE) -> str:
    return base + "\n" + select


EXPLODE_LINE_IDS_SQL = _q("SELECT speaker1_id, speaker2_id, movie_id, line_id, item_pos FROM ex")
LINE_ORDINAL_SQL = _q(f"SELECT DISTINCT line_id, {_ordinal('line_id')} AS line_no FROM ex "
                      f"WHERE {_ordinal('line_id')} IS NOT NULL")
SPEAKER_GENDERS_SQL = "SELECT speaker_id, gender FROM speakers"
GENDER_PAIR_SQL = f"""
SELECT p.speaker1_id, p.speaker2_id, coalesce(a.gender, '?') AS gender1,
       coalesce(b.gender, '?') AS gender2,
       {_code("coalesce(a.gender, '?')", "coalesce(b.gender, '?')")} AS gender_pair
FROM (SELECT DISTINCT speaker1_id, speaker2_id FROM dialogues) p
JOIN speakers a ON a.speaker_id = p.speaker1_id JOIN speakers b ON b.speaker_id = p.speaker2_id"""
FLAG_PHRASE_SQL = (f"SELECT line_id, coalesce(contains({_lower('text')}, 'i love you'), false) "
                   f"AS is_trigger FROM utterances")
PAIR_KEY_SQL = (f"SELECT movie_id, speaker1_id, speaker2_id, {_pair_key()} AS pair_key "
                f"FROM (SELECT DISTINCT movie_id, speaker1_id, speaker2_id FROM dialogues)")
JOIN_LINE_TEXT_SQL = _q("SELECT speaker1_id, speaker2_id, movie_id, line_id, line_no, text FROM jt "
                        "WHERE line_no IS NOT NULL")
MERGE_DUPLICATE_LINES_SQL = _q("SELECT * FROM merged")
JOIN_FIRST_GENDER_SQL = _q("""SELECT m.line_no, m.movie_id, m.speaker1_id, m.speaker2_id, m.line_ids,
  m.text, g1.g AS gender1 FROM merged m JOIN g g1 ON g1.speaker_id = m.speaker1_id""")
JOIN_SECOND_GENDER_SQL = _q("""SELECT m.line_no, m.movie_id, m.speaker1_id, m.speaker2_id, m.line_ids,
  m.text, g1.g AS gender1, g2.g AS gender2 FROM merged m JOIN g g1 ON g1.speaker_id = m.speaker1_id
  JOIN g g2 ON g2.speaker_id = m.speaker2_id""")
PAIR_TURNS_SQL = _q("SELECT * FROM pt")
FILTER_GENDER_PAIR_SQL = _q("SELECT * FROM fm")
ORDER_IN_PAIR_SQL = _q("SELECT pair_key, pos, line_no, line_ids FROM num")
FIRST_TRIGGER_SQL = _q("SELECT pair_key, n_lines, first_pos, n_triggers FROM fp")
LABEL_PAIRS_SQL = _q("SELECT pair_key, bool_or(is_trigger) AS label FROM fm GROUP BY pair_key")
DROP_OPENING_TRIGGER_SQL = _q("SELECT pair_key, label FROM anc")
POSITIVE_ANCHOR_SQL = _q("""SELECT a.pair_key, a.anchor_pos, n.line_no AS anchor_line_no,
  n.line_ids AS anchor_line_ids FROM anc a JOIN num n ON n.pair_key = a.pair_key AND n.pos = a.anchor_pos
  WHERE a.label""")
RANDOM_ANCHOR_SQL = _q("""SELECT a.pair_key, a.n_lines, a.anchor_pos, n.line_no AS anchor_line_no
  FROM anc a JOIN num n ON n.pair_key = a.pair_key AND n.pos = a.anchor_pos WHERE NOT a.label""")
CONTEXT_WINDOW_SQL = _q("SELECT pair_key, pos, line_ids, text FROM ctx")
TRIGGER_EVIDENCE_SQL = _q("SELECT pair_key, evidence FROM examples")
CONCAT_CONTEXT_SQL = _q("SELECT pair_key, context_ids, context_text, context_len FROM examples")
BUILD_EXAMPLES_SQL = _q("SELECT * FROM examples")
CLASS_COUNTS_SQL = _q("SELECT label, count(*)::BIGINT AS n FROM examples GROUP BY label")
DOWNSAMPLE_NEGATIVES_SQL = _q("SELECT * FROM kept")
FORMAT_DATASET_SQL = _q("""SELECT CASE WHEN label THEN 'pre_love' ELSE 'neutral' END AS target, pair_key,
  replace(evidence, ',', ' ') AS evidence, context_ids, replace(context_text, ',', ' ') AS context_text
  FROM examples""")
BUILD_DATASET_SQL = _q("SELECT * FROM dataset")
CONTEXT_LENGTH_COUNTS_SQL = _q("SELECT label, context_len, count(*)::BIGINT AS n FROM examples GROUP BY ALL")
FIRST_TRIGGER_POSITION_COUNTS_SQL = _q(
    "SELECT first_pos, count(*)::BIGINT AS n_pairs FROM fp WHERE first_pos IS NOT NULL GROUP BY first_pos")
GENDER_PAIR_COUNTS_SQL = _q("""SELECT gender_pair, count(*)::BIGINT AS n_rows,
  count(DISTINCT pair_key)::BIGINT AS n_pairs, count(*) FILTER (WHERE is_trigger)::BIGINT AS n_trigger_rows
  FROM pt GROUP BY gender_pair""")
TOP_PAIRS_BY_LINES_SQL = _q("""SELECT pair_key, n_rows, rank FROM (
  SELECT pair_key, count(*)::BIGINT AS n_rows,
         row_number() OVER (ORDER BY count(*) DESC, pair_key)::BIGINT AS rank
  FROM pt GROUP BY pair_key) WHERE rank <= 100""")


def _phrase_sweep(phrases: list[str]) -> str:
    parts = []
    for p in phrases:
        parts.append(f"""SELECT '{p}' AS phrase,
  count(*) FILTER (WHERE first_pos > 1)::BIGINT AS n_positive,
  count(*) FILTER (WHERE first_pos IS NULL)::BIGINT AS n_negative,
  count(*) FILTER (WHERE first_pos = 1)::BIGINT AS n_dropped
FROM (SELECT pair_key, min(pos) FILTER (WHERE contains({_lower('text')}, '{p}')) AS first_pos
      FROM num GROUP BY pair_key)""")
    return _q("\nUNION ALL\n".join(parts))


PHRASE_SWEEP_COUNTS_SQL = _phrase_sweep(["i love you", "love you", "i love"])

NORMALIZED_GENDER_DATASET_SQL = ("WITH " + _corpus_ctes(gender_expr="lower(trim(gender))")
                                 + _sequence_ctes() + "\nSELECT * FROM examples")
BUILD_DIALOGUE_DATASET_SQL = ("WITH " + _corpus_ctes(dialogue_units=True)
                              + _sequence_ctes(lookback=4, order="line_no, line_ids")
                              + "\nSELECT * FROM dataset")
ASSEMBLE_DIALOGUES_SQL = ("WITH " + _corpus_ctes(dialogue_units=True) + """
SELECT speaker1_id, speaker2_id, movie_id, line_ids_raw,
  string_agg(line_id, ',' ORDER BY item_pos, text) AS unit_ids,
  string_agg(text, ',' ORDER BY item_pos, text) AS unit_text,
  min(line_no)::BIGINT AS unit_no, count(*)::BIGINT AS n_lines
FROM jt GROUP BY speaker1_id, speaker2_id, movie_id, line_ids_raw""")

# ---- data-quality checks -----------------------------------------------------------------

_LISTED = """
WITH pieces AS (
  SELECT *, list_distinct(list_filter(string_split(translate(line_ids_raw, '[]'' ', ''), ','),
                                      lambda x: x <> '')) AS ids
  FROM dialogues
), listed AS (SELECT speaker1_id, speaker2_id, movie_id, line_ids_raw, unnest(ids) AS line_id FROM pieces)"""

DANGLING_LINE_IDS_SQL = _LISTED + """
SELECT line_id, count(*)::BIGINT AS n_dialogues FROM listed
WHERE line_id NOT IN (SELECT line_id FROM utterances) GROUP BY line_id"""
ORPHAN_LINES_SQL = _LISTED + """
SELECT line_id, min(movie_id) AS movie_id, count(*)::BIGINT AS n_rows FROM utterances
WHERE line_id NOT IN (SELECT line_id FROM listed) GROUP BY line_id"""
UNKNOWN_SPEAKERS_SQL = """
SELECT speaker_id, count(*)::BIGINT AS n_dialogues
FROM (SELECT unnest(list_distinct([speaker1_id, speaker2_id])) AS speaker_id FROM dialogues)
WHERE speaker_id NOT IN (SELECT speaker_id FROM speakers) GROUP BY speaker_id"""
CONFLICTING_SPEAKERS_SQL = """
SELECT speaker_id, sum(c)::BIGINT AS n_rows, count(*)::BIGINT AS n_versions,
       count(DISTINCT [gender])::BIGINT AS n_genders
FROM (SELECT speaker_id, speaker_name, movie_id, title, gender, credit_pos, count(*) AS c
      FROM speakers GROUP BY ALL)
GROUP BY speaker_id HAVING count(*) >= 2"""
CONFLICTING_LINE_VERSIONS_SQL = """
SELECT line_id, sum(c)::BIGINT AS n_rows, count(*)::BIGINT AS n_versions,
       count(DISTINCT [text])::BIGINT AS n_texts
FROM (SELECT line_id, speaker_id, movie_id, speaker_name, text, count(*) AS c FROM utterances GROUP BY ALL)
GROUP BY line_id HAVING count(*) >= 2"""
SHARED_LINE_IDS_SQL = """
WITH pieces AS (
  SELECT *, list_distinct(list_filter(string_split(translate(line_ids_raw, '[]'' ', ''), ','),
                                      lambda x: x <> '')) AS ids
  FROM (SELECT DISTINCT * FROM dialogues)
), listed AS (SELECT *, unnest(ids) AS line_id FROM pieces)
SELECT line_id, count(*)::BIGINT AS n_dialogues,
       count(DISTINCT """ + _pair_key() + """)::BIGINT AS n_pairs
FROM listed GROUP BY line_id HAVING count(*) >= 2"""
CORPUS_QUALITY_REPORT_SQL = _LISTED + f"""
SELECT 'utterance_repeats' AS "check", ((SELECT count(*) FROM utterances)
        - (SELECT count(*) FROM (SELECT DISTINCT * FROM utterances)))::BIGINT AS n
UNION ALL SELECT 'conflicting_line_ids', (SELECT count(*) FROM ({CONFLICTING_LINE_VERSIONS_SQL}))::BIGINT
UNION ALL SELECT 'null_text', (SELECT count(*) FROM utterances WHERE text IS NULL)::BIGINT
UNION ALL SELECT 'dialogue_repeats', ((SELECT count(*) FROM dialogues)
        - (SELECT count(*) FROM (SELECT DISTINCT * FROM dialogues)))::BIGINT
UNION ALL SELECT 'empty_lists', (SELECT count(*) FROM pieces WHERE line_ids_raw IS NULL OR len(ids) = 0)::BIGINT
UNION ALL SELECT 'dangling_ids', (SELECT count(DISTINCT line_id) FROM listed
        WHERE line_id NOT IN (SELECT line_id FROM utterances))::BIGINT
UNION ALL SELECT 'orphan_lines', (SELECT count(DISTINCT line_id) FROM utterances
        WHERE line_id NOT IN (SELECT line_id FROM listed))::BIGINT
UNION ALL SELECT 'shared_ids', (SELECT count(*) FROM ({SHARED_LINE_IDS_SQL}))::BIGINT
UNION ALL SELECT 'unknown_speakers', (SELECT count(*) FROM ({UNKNOWN_SPEAKERS_SQL}))::BIGINT
UNION ALL SELECT 'speaker_repeats', ((SELECT count(*) FROM speakers)
        - (SELECT count(*) FROM (SELECT DISTINCT * FROM speakers)))::BIGINT
UNION ALL SELECT 'conflicting_speaker_ids', (SELECT count(*) FROM ({CONFLICTING_SPEAKERS_SQL}))::BIGINT
UNION ALL SELECT 'odd_genders', (SELECT count(*) FROM speakers
        WHERE gender IS NULL OR gender NOT IN ('m', 'f', '?'))::BIGINT"""

DECLARATION_REPLIES_SQL = f"""
WITH fm AS (
  SELECT DISTINCT p.speaker1_id, p.speaker2_id FROM dialogues p
  JOIN speakers a ON a.speaker_id = p.speaker1_id JOIN speakers b ON b.speaker_id = p.speaker2_id
  WHERE {_code("coalesce(a.gender, '?')", "coalesce(b.gender, '?')")} = 'fm'),
pieces AS (
  SELECT DISTINCT {_pair_key()} AS pair_key, speaker1_id, speaker2_id,
         unnest(string_split(translate(line_ids_raw, '[]'' ', ''), ',')) AS line_id
  FROM dialogues JOIN fm USING (speaker1_id, speaker2_id)),
lines AS (SELECT DISTINCT pair_key, line_id, {_ordinal('line_id')} AS line_no FROM pieces
          WHERE {_ordinal('line_id')} IS NOT NULL AND line_id IN (SELECT line_id FROM utterances)),
said AS (
  SELECT DISTINCT l.pair_key, l.line_id, l.line_no, u.speaker_id
  FROM lines l JOIN pieces p ON p.pair_key = l.pair_key AND p.line_id = l.line_id
  JOIN utterances u ON u.line_id = l.line_id AND u.speaker_id IN (p.speaker1_id, p.speaker2_id)
  WHERE contains({_lower('u.text')}, 'i love you')),
firsts AS (SELECT *, count(*) OVER (PARTITION BY pair_key)::BIGINT AS n_declarations FROM said
           QUALIFY row_number() OVER (PARTITION BY pair_key ORDER BY line_no, line_id, speaker_id) = 1),
back AS (SELECT s.* FROM said s JOIN firsts f ON f.pair_key = s.pair_key AND s.speaker_id <> f.speaker_id AND s.line_no > f.line_no
         QUALIFY row_number() OVER (PARTITION BY s.pair_key ORDER BY s.line_no, s.line_id, s.speaker_id) = 1),
gaps AS (SELECT b.pair_key, count(DISTINCT l.line_no)::BIGINT AS reply_gap
         FROM back b JOIN firsts f ON f.pair_key = b.pair_key
         JOIN lines l ON l.pair_key = b.pair_key AND l.line_no > f.line_no AND l.line_no <= b.line_no GROUP BY b.pair_key),
one_gender AS (SELECT speaker_id, max(gender) AS gender FROM speakers GROUP BY speaker_id
               HAVING count(DISTINCT coalesce(gender, 'none')) = 1)
SELECT f.pair_key, f.line_id AS first_line_id, f.speaker_id AS first_speaker_id, o.gender AS first_gender,
       b.line_id AS reply_line_id, g.reply_gap, f.n_declarations
FROM firsts f LEFT JOIN back b ON b.pair_key = f.pair_key LEFT JOIN gaps g ON g.pair_key = f.pair_key
LEFT JOIN one_gender o ON o.speaker_id = f.speaker_id"""

# ---- profiles ----------------------------------------------------------------------------

TRIGGER_LINES_BY_MOVIE_SQL = f"""
SELECT movie_id, count(*)::BIGINT AS n_lines, count(*) FILTER (WHERE t)::BIGINT AS n_trigger,
       (count(*) FILTER (WHERE t))::DOUBLE / count(*) AS share
FROM (SELECT movie_id, line_id, bool_or(coalesce(contains({_lower('text')}, 'i love you'), false)) AS t
      FROM utterances GROUP BY movie_id, line_id)
GROUP BY movie_id"""
MOVIE_PROFILE_SQL = f"""
WITH movies AS (SELECT movie_id FROM utterances UNION SELECT movie_id FROM dialogues
                UNION SELECT movie_id FROM speakers),
l AS (SELECT movie_id, sum(r)::BIGINT AS n_utterances, count(*)::BIGINT AS n_lines,
             count(*) FILTER (WHERE t)::BIGINT AS n_trigger_lines
      FROM (SELECT movie_id, line_id, count(*) AS r,
                   bool_or(coalesce(contains({_lower('text')}, 'i love you'), false)) AS t
            FROM utterances GROUP BY movie_id, line_id) GROUP BY movie_id),
d AS (SELECT movie_id, count(*)::BIGINT AS n_dialogues, count(DISTINCT {_pair_key()})::BIGINT AS n_pairs
      FROM dialogues GROUP BY movie_id),
s AS (SELECT movie_id, count(DISTINCT speaker_id)::BIGINT AS n_speakers, min(title) AS title
      FROM speakers GROUP BY movie_id)
SELECT m.movie_id, s.title, coalesce(n_utterances, 0)::BIGINT AS n_utterances,
       coalesce(n_lines, 0)::BIGINT AS n_lines, coalesce(n_trigger_lines, 0)::BIGINT AS n_trigger_lines,
       coalesce(n_dialogues, 0)::BIGINT AS n_dialogues, coalesce(n_pairs, 0)::BIGINT AS n_pairs,
       coalesce(n_speakers, 0)::BIGINT AS n_speakers
FROM movies m LEFT JOIN l USING (movie_id) LEFT JOIN d USING (movie_id) LEFT JOIN s USING (movie_id)"""
SPEAKER_ACTIVITY_SQL = f"""
WITH named AS (
  SELECT unnest(list_distinct([speaker1_id, speaker2_id])) AS speaker_id, speaker1_id, speaker2_id
  FROM dialogues),
ids AS (SELECT speaker_id FROM utterances UNION SELECT speaker_id FROM named),
l AS (SELECT speaker_id, count(*)::BIGINT AS n_lines, count(*) FILTER (WHERE t)::BIGINT AS n_trigger_lines
      FROM (SELECT speaker_id, line_id,
                   bool_or(coalesce(contains({_lower('text')}, 'i love you'), false)) AS t
            FROM utterances GROUP BY speaker_id, line_id) GROUP BY speaker_id),
d AS (SELECT speaker_id, count(*)::BIGINT AS n_dialogues,
             count(DISTINCT CASE WHEN speaker1_id = speaker_id THEN speaker2_id ELSE speaker1_id END)
               FILTER (WHERE (CASE WHEN speaker1_id = speaker_id THEN speaker2_id ELSE speaker1_id END)
                              <> speaker_id)::BIGINT AS n_partners
      FROM named GROUP BY speaker_id)
SELECT i.speaker_id, coalesce(n_lines, 0)::BIGINT AS n_lines,
       coalesce(n_trigger_lines, 0)::BIGINT AS n_trigger_lines,
       coalesce(n_dialogues, 0)::BIGINT AS n_dialogues, coalesce(n_partners, 0)::BIGINT AS n_partners
FROM ids i LEFT JOIN l USING (speaker_id) LEFT JOIN d USING (speaker_id)"""
APPROX_DISTINCT_PAIRS_BY_MOVIE_SQL = f"""
SELECT movie_id, count(DISTINCT {_pair_key()})::BIGINT AS pairs_est,
       (SELECT count(DISTINCT s) FROM (SELECT unnest([d2.speaker1_id, d2.speaker2_id]) AS s
          FROM dialogues d2 WHERE d2.movie_id = d.movie_id))::BIGINT AS speakers_est
FROM dialogues d GROUP BY movie_id"""

# ---- events ---------------------------------------------------------------------------------

EVENTS_PRE_TRIGGER_CONTEXT_SQL = f"""
WITH e AS (
  SELECT *, coalesce(event_type = 'purchase' AND value > 200, false) AS trig,
         row_number() OVER (PARTITION BY user_id ORDER BY ts NULLS FIRST, event_id NULLS FIRST,
                            event_type NULLS FIRST, value NULLS FIRST)::BIGINT AS pos,
         count(*) OVER (PARTITION BY user_id)::BIGINT AS n
  FROM events WHERE user_id IS NOT NULL),
fp AS (SELECT user_id, any_value(n) AS n, min(pos) FILTER (WHERE trig) AS first_pos FROM e GROUP BY user_id),
anc AS (SELECT user_id, n, first_pos, first_pos IS NOT NULL AS label,
               CASE WHEN first_pos IS NOT NULL THEN first_pos - 1
                    ELSE floor({_draw('anchor', 'CAST(user_id AS VARCHAR)')} * n)::BIGINT + 1 END AS anchor_pos
        FROM fp WHERE first_pos IS NULL OR first_pos > 1),
ev AS (SELECT e.user_id, '(' || e.event_id || ') ' || coalesce(e.event_type, '') AS evidence
       FROM e JOIN anc a ON a.user_id = e.user_id AND e.pos = a.first_pos)
SELECT a.user_id, a.label, coalesce(any_value(ev.evidence), '') AS evidence,
       string_agg(CAST(e.event_id AS VARCHAR), ' | ' ORDER BY e.pos DESC) AS context_ids,
       string_agg(coalesce(e.event_type, ''), ' | ' ORDER BY e.pos DESC) AS context_text,
       count(*)::BIGINT AS context_len
FROM anc a JOIN e ON e.user_id = a.user_id AND e.pos BETWEEN a.anchor_pos - 5 AND a.anchor_pos
LEFT JOIN ev ON ev.user_id = a.user_id
GROUP BY a.user_id, a.label"""

# ---- summaries -------------------------------------------------------------------------------

_WORDS = "regexp_extract_all({x}, '[\\p{{L}}\\p{{N}}]+')"


def _tokens(x: str) -> str:
    return _WORDS.format(x=_lower(f"coalesce({x}, '')"))


APPROX_TOP_UNIGRAMS_SQL = f"""
WITH w AS (SELECT unnest({_tokens('text')}) AS term FROM utterances),
c AS (SELECT term, count(*)::BIGINT AS n FROM w GROUP BY term)
SELECT term, n AS n_est FROM c WHERE n >= 0.001 * (SELECT sum(n) FROM c)"""

# ---- learning -------------------------------------------------------------------------------

def _nb_ctes(source: str = "split", key: str = "pair_key", text: str = "context_text", k: int = 100,
             train: str = "split = 'train'", test: str = "split = 'validation'", sfx: str = "") -> str:
    """Naive Bayes CTEs over ``source(key, target, text, ...)``: vocab, feat, model, scored."""
    return f""",
words{sfx} AS (SELECT {key} AS key, unnest({_tokens(text)}) AS term FROM {source} WHERE {train}),
vocab{sfx} AS (SELECT term, n, row_number() OVER (ORDER BY n DESC, term)::BIGINT AS rank
          FROM (SELECT term, count(*)::BIGINT AS n FROM words{sfx} GROUP BY term)
          QUALIFY row_number() OVER (ORDER BY n DESC, term) <= {k}),
feat{sfx} AS (SELECT key AS {key}, term, count(*)::BIGINT AS count
         FROM (SELECT {key} AS key, unnest({_tokens(text)}) AS term FROM {source} WHERE ({train}) OR ({test}))
         WHERE term IN (SELECT term FROM vocab{sfx}) GROUP BY key, term),
cls{sfx} AS (SELECT unnest(['pre_love', 'neutral']) AS class),
nc{sfx} AS (SELECT c.class, count(s.{key}) AS n_c FROM cls{sfx} c LEFT JOIN (SELECT * FROM {source} WHERE {train}) s
         ON s.target = c.class GROUP BY c.class),
ntot{sfx} AS (SELECT count(*) AS n FROM {source} WHERE {train}),
nct{sfx} AS (SELECT s.target AS class, f.term, sum(f.count) AS n_ct FROM feat{sfx} f
          JOIN (SELECT * FROM {source} WHERE {train}) s ON s.{key} = f.{key} GROUP BY ALL),
tok{sfx} AS (SELECT class, sum(n_ct) AS tokens_c FROM nct{sfx} GROUP BY class),
model{sfx} AS (
  SELECT c.class, v.term, ln((nc.n_c + 1) / ((SELECT n FROM ntot{sfx}) + 2)) AS log_prior,
         ln((coalesce(nct.n_ct, 0) + 1) / (coalesce(tok.tokens_c, 0) + (SELECT count(*) FROM vocab{sfx})))
           AS log_likelihood
  FROM cls{sfx} c CROSS JOIN vocab{sfx} v JOIN nc{sfx} nc ON nc.class = c.class
  LEFT JOIN nct{sfx} nct ON nct.class = c.class AND nct.term = v.term
  LEFT JOIN tok{sfx} tok ON tok.class = c.class),
w{sfx} AS (SELECT term, max(log_likelihood) FILTER (WHERE class = 'pre_love')
                   - max(log_likelihood) FILTER (WHERE class = 'neutral') AS w FROM model{sfx} GROUP BY term),
prior{sfx} AS (SELECT ln((max(n_c) FILTER (WHERE class = 'pre_love') + 1) / ((SELECT n FROM ntot{sfx}) + 2))
               - ln((max(n_c) FILTER (WHERE class = 'neutral') + 1) / ((SELECT n FROM ntot{sfx}) + 2)) AS d
           FROM nc{sfx}),
scores{sfx} AS (
  SELECT s.{key}, s.target, (SELECT d FROM prior{sfx}) + coalesce(sum(f.count * w.w), 0) AS score
  FROM (SELECT * FROM {source} WHERE {test}) s LEFT JOIN feat{sfx} f ON f.{key} = s.{key}
  LEFT JOIN w{sfx} w ON w.term = f.term GROUP BY s.{key}, s.target),
scored{sfx} AS (SELECT *, CASE WHEN score > 0 THEN 'pre_love' ELSE 'neutral' END AS prediction
                FROM scores{sfx})"""


_SPLIT = f""",
split AS (SELECT *, CASE WHEN {_draw('split', 'pair_key')} < 0.8 THEN 'train' ELSE 'validation' END AS split
          FROM dataset)""" + _nb_ctes()
TRAIN_VALIDATION_SPLIT_SQL = _BASE + _SPLIT + "\nSELECT pair_key, target, split FROM split"
TOP_UNIGRAMS_SQL = _BASE + _SPLIT + "\nSELECT term, n, rank FROM vocab"
UNIGRAM_FEATURES_SQL = _BASE + _SPLIT + "\nSELECT pair_key, term, count FROM feat"
TRAIN_CLASSIFIER_SQL = _BASE + _SPLIT + "\nSELECT class, term, log_prior, log_likelihood FROM model"
SCORE_EXAMPLES_SQL = _BASE + _SPLIT + "\nSELECT pair_key, target, score, prediction FROM scored"
def _metrics(sfx: str = "") -> str:
    return f"""
SELECT n, tp, fp, tn, fn,
  CASE WHEN n > 0 THEN (tp + tn)::DOUBLE / n END AS accuracy,
  CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) END AS precision,
  CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) END AS recall,
  CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) END AS f1,
  CASE WHEN tp + fn > 0 AND fp + tn > 0 THEN
    (SELECT (sum(r) FILTER (WHERE target = 'pre_love')
             - count(*) FILTER (WHERE target = 'pre_love') * (count(*) FILTER (WHERE target = 'pre_love') + 1) / 2.0)
            / (count(*) FILTER (WHERE target = 'pre_love') * count(*) FILTER (WHERE target <> 'pre_love'))
     FROM (SELECT target, (rank() OVER (ORDER BY round(score, 9))
                           + rank() OVER (ORDER BY round(score, 9)) + count(*) OVER (PARTITION BY round(score, 9)) - 1)
                          / 2.0 AS r FROM scored{sfx}))
  END AS auc
FROM (SELECT count(*)::BIGINT AS n,
        count(*) FILTER (WHERE target = 'pre_love' AND prediction = 'pre_love')::BIGINT AS tp,
        count(*) FILTER (WHERE target <> 'pre_love' AND prediction = 'pre_love')::BIGINT AS fp,
        count(*) FILTER (WHERE target <> 'pre_love' AND prediction <> 'pre_love')::BIGINT AS tn,
        count(*) FILTER (WHERE target = 'pre_love' AND prediction <> 'pre_love')::BIGINT AS fn
      FROM scored{sfx})"""


EVALUATE_CLASSIFIER_SQL = _BASE + _SPLIT + _metrics()
TRAIN_TRIGGER_CLASSIFIER_SQL = EVALUATE_CLASSIFIER_SQL


PREDICT_NEXT_TRIGGER_SQL = _BASE + _SPLIT + f""",
latest AS (SELECT pair_key, line_ids, text, pos FROM num JOIN fp USING (pair_key)
           WHERE first_pos IS NULL AND pos > n_lines - 6),
found AS (SELECT pair_key, sum(w.w) AS s FROM (SELECT pair_key, unnest({_tokens('text')}) AS term FROM latest)
          JOIN w USING (term) GROUP BY pair_key),
pairs AS (SELECT pair_key, string_agg(line_ids, ' | ' ORDER BY pos DESC) AS context_ids, count(*)::BIGINT AS context_len
          FROM latest GROUP BY pair_key)
SELECT pair_key, context_ids, context_len, (SELECT d FROM prior) + coalesce(s, 0) AS score,
       CASE WHEN (SELECT d FROM prior) + coalesce(s, 0) > 0 THEN 'pre_love' ELSE 'neutral' END AS prediction
FROM pairs LEFT JOIN found USING (pair_key)"""
REPLAY_PREDICTIONS_SQL = _BASE + _SPLIT + f""",
held AS (SELECT num.pair_key, pos, first_pos, text FROM num JOIN fp USING (pair_key)
         WHERE {_draw('split', 'num.pair_key')} >= 0.8 AND (first_pos IS NULL OR pos < first_pos)),
line_sums AS (SELECT pair_key, pos, sum(w.w) AS s FROM (SELECT pair_key, pos, unnest({_tokens('text')}) AS term FROM held)
              JOIN w USING (term) GROUP BY pair_key, pos),
replayed AS (SELECT h.pair_key, h.pos, h.first_pos, (SELECT d FROM prior) + coalesce(sum(l.s), 0) AS score
             FROM held h LEFT JOIN line_sums l ON l.pair_key = h.pair_key AND l.pos BETWEEN h.pos - 5 AND h.pos GROUP BY ALL)
SELECT coalesce(first_pos - pos, 0)::BIGINT AS lines_ahead, count(*)::BIGINT AS n_contexts,
       count(*) FILTER (WHERE score > 0)::BIGINT AS n_alarms, avg(score) AS mean_score
FROM replayed GROUP BY 1"""


VOCABULARY_SIZE_COMPARISON_SQL = (
    _BASE + _SPLIT.replace("scored AS", "scored_unused AS")
    + _nb_ctes(k=100, sfx="_100") + _nb_ctes(k=500, sfx="_500") + "\n"
    + "SELECT 100::BIGINT AS k, * FROM (" + _metrics("_100") + ")\nUNION ALL\n"
    + "SELECT 500::BIGINT AS k, * FROM (" + _metrics("_500") + ")")

_FOLDS = f""",
folds AS (SELECT *, floor({_draw('fold', 'pair_key')} * 5)::BIGINT AS fold FROM dataset)"""
CROSS_VALIDATE_CLASSIFIER_SQL = (
    _BASE + _FOLDS
    + "".join(_nb_ctes(source="folds", train=f"fold <> {f}", test=f"fold = {f}", sfx=f"_{f}")
              for f in range(5))
    + "\n" + "\nUNION ALL\n".join(
        f"SELECT {f}::BIGINT AS fold, * FROM ({_metrics(f'_{f}')}) WHERE n > 0" for f in range(5)))

DOCUMENT_QUALITY_CLASSIFIER_SQL = (
    f"""WITH docs AS (
  SELECT CAST(d.doc_id AS VARCHAR) AS doc_key,
         CASE WHEN l.quality = 1 THEN 'pre_love' ELSE 'neutral' END AS target, d.text
  FROM documents d JOIN labels l ON l.doc_id = d.doc_id WHERE l.quality IS NOT NULL),
split AS (SELECT *, CASE WHEN {_draw('split', 'doc_key')} < 0.8 THEN 'train' ELSE 'validation' END AS split
          FROM docs)"""
    + _nb_ctes(key="doc_key", text="text") + _metrics())

# ---- delivered records ----------------------------------------------------------------------

_WHITE = r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*"


def _records(table: str, source: str, name: str) -> str:
    """CTE ``name``: records with cleaned value ``c``, ``fields`` and first failing ``reason``."""
    need = {"utterances": 4, "dialogues": 4, "speakers": 5}[source]
    idp = {"utterances": "L[0-9]+", "speakers": "u[0-9]+"}.get(source)
    reason = [f"WHEN regexp_full_match(c, '{_WHITE}') THEN 'blank'",
              f"WHEN len(fields) < {need} THEN 'too_few_fields'"]
    if idp:
        reason.append(f"WHEN NOT regexp_full_match(fields[1], '{idp}') THEN 'bad_id'")
    if source == "dialogues":
        reason.append("WHEN NOT (starts_with(fields[4], '[') AND ends_with(fields[4], ']')) THEN 'bad_list'")
    return f"""
{name}_c AS (
  SELECT file_path, arrived_at, value, CASE WHEN ends_with(c0, chr(13)) THEN substr(c0, 1, length(c0) - 1)
         ELSE c0 END AS c
  FROM (SELECT *, CASE WHEN starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END AS c0
        FROM {table})),
{name}_s AS (
  SELECT *, CASE WHEN contains(c, ' +++$+++ ') THEN string_split(c, ' +++$+++ ')
                 ELSE string_split(c, '@') END AS parts FROM {name}_c),
{name}_k AS (
  SELECT *, coalesce(list_position(list_transform(list_reverse(parts), lambda x: x <> ''), true), 0) AS k
  FROM {name}_s),
{name}_f AS (
  SELECT *, CASE WHEN k = 0 THEN []::VARCHAR[] ELSE parts[1:len(parts) - k + 1] END AS fields FROM {name}_k),
{name} AS (SELECT '{source}' AS source, file_path, arrived_at, value, c, fields,
                  CASE {' '.join(reason)} END AS reason FROM {name}_f)"""


_RECORDS = ("WITH " + _records("line_records", "utterances", "lr") + ","
            + _records("dialogue_records", "dialogues", "dr") + ","
            + _records("speaker_records", "speakers", "sr") + """,
sl AS (SELECT fields[1] AS line_id, fields[2] AS speaker_id, fields[3] AS movie_id,
              fields[4] AS speaker_name, coalesce(fields[5], '') AS text, file_path, arrived_at, c
       FROM lr WHERE reason IS NULL),
sd AS (SELECT fields[1] AS speaker1_id, fields[2] AS speaker2_id, fields[3] AS movie_id,
              fields[4] AS line_ids_raw, file_path, arrived_at, c FROM dr WHERE reason IS NULL),
ss AS (SELECT fields[1] AS speaker_id, fields[2] AS speaker_name, fields[3] AS movie_id,
              fields[4] AS title, fields[5] AS gender, fields[6] AS credit_pos, file_path, arrived_at, c
       FROM sr WHERE reason IS NULL),
allr AS (SELECT * FROM lr UNION ALL SELECT * FROM dr UNION ALL SELECT * FROM sr),
latest_lines AS (
  SELECT line_id, speaker_id, movie_id, speaker_name, text FROM sl
  QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY arrived_at DESC, text DESC, speaker_id DESC,
                                                           speaker_name DESC, movie_id DESC, file_path DESC) = 1),
latest_speakers AS (
  SELECT speaker_id, speaker_name, movie_id, title, gender, credit_pos FROM ss
  QUALIFY row_number() OVER (PARTITION BY speaker_id ORDER BY arrived_at DESC, c DESC) = 1),
new_dialogues AS (SELECT DISTINCT speaker1_id, speaker2_id, movie_id, line_ids_raw FROM sd),
up_utterances AS (
  SELECT * FROM latest_lines UNION ALL
  SELECT line_id, speaker_id, movie_id, speaker_name, text FROM utterances
  WHERE line_id NOT IN (SELECT line_id FROM latest_lines)),
up_speakers AS (
  SELECT * FROM latest_speakers UNION ALL
  SELECT speaker_id, speaker_name, movie_id, title, gender, credit_pos FROM speakers
  WHERE speaker_id NOT IN (SELECT speaker_id FROM latest_speakers)),
up_dialogues AS (
  SELECT speaker1_id, speaker2_id, movie_id, line_ids_raw FROM dialogues UNION ALL
  SELECT * FROM new_dialogues n WHERE NOT EXISTS (
    SELECT 1 FROM dialogues d WHERE d.speaker1_id = n.speaker1_id AND d.speaker2_id = n.speaker2_id
      AND d.movie_id = n.movie_id AND d.line_ids_raw = n.line_ids_raw))""")

SCAN_LINES_SQL = _RECORDS + "\nSELECT line_id, speaker_id, movie_id, speaker_name, text, file_path, arrived_at FROM sl"
SCAN_DIALOGUES_SQL = _RECORDS + "\nSELECT speaker1_id, speaker2_id, movie_id, line_ids_raw, file_path, arrived_at FROM sd"
SCAN_SPEAKERS_SQL = _RECORDS + ("\nSELECT speaker_id, speaker_name, movie_id, title, gender, credit_pos, "
                                "file_path, arrived_at FROM ss")
QUARANTINE_RECORDS_SQL = _RECORDS + "\nSELECT source, file_path, arrived_at, value, reason FROM allr WHERE reason IS NOT NULL"
DELIVERY_FILE_REPORT_SQL = _RECORDS + """,
copies AS (SELECT source, c, file_path, arrived_at, count(*) AS cnt FROM allr WHERE reason IS NULL GROUP BY ALL),
firsts AS (SELECT source, c, file_path, cnt,
                  row_number() OVER (PARTITION BY source, c ORDER BY arrived_at, file_path) AS rn FROM copies),
rep AS (SELECT file_path, sum(cnt - CASE WHEN rn = 1 THEN 1 ELSE 0 END) AS n_repeats FROM firsts GROUP BY file_path)
SELECT a.file_path, any_value(a.source) AS source, min(a.arrived_at) AS arrived_at,
       CASE WHEN bool_or(contains(a.c, ' +++$+++ ')) THEN ' +++$+++ ' ELSE '@' END AS delimiter,
       count(*)::BIGINT AS n_records, count(*) FILTER (WHERE a.reason IS NOT NULL)::BIGINT AS n_rejected,
       coalesce(any_value(rep.n_repeats), 0)::BIGINT AS n_repeats
FROM allr a LEFT JOIN rep ON rep.file_path = a.file_path GROUP BY a.file_path"""
INGEST_CORPUS_RECORDS_SQL = _RECORDS + """,
src AS (SELECT unnest(['utterances', 'dialogues', 'speakers']) AS source),
agg AS (SELECT source, count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
               count(DISTINCT c) FILTER (WHERE reason IS NULL) AS parsed,
               count(*) FILTER (WHERE reason IS NULL) - count(DISTINCT c) FILTER (WHERE reason IS NULL) AS rep
        FROM allr GROUP BY source)
SELECT s.source, o.outcome, (CASE o.outcome WHEN 'parsed' THEN coalesce(a.parsed, 0)
                                             WHEN 'repeat' THEN coalesce(a.rep, 0)
                                             ELSE coalesce(a.rejected, 0) END)::BIGINT AS n
FROM src s CROSS JOIN (SELECT unnest(['parsed', 'repeat', 'rejected']) AS outcome) o
LEFT JOIN agg a ON a.source = s.source"""
UPSERT_UTTERANCES_SQL = _RECORDS + "\nSELECT * FROM up_utterances"
UPSERT_SPEAKERS_SQL = _RECORDS + "\nSELECT * FROM up_speakers"
APPEND_DIALOGUES_SQL = _RECORDS + "\nSELECT * FROM up_dialogues"
REFRESH_DATASET_SQL = (_RECORDS + "," + _corpus_ctes(utterances="up_utterances", dialogues="up_dialogues",
                                                     speakers="up_speakers")
                       + _sequence_ctes() + "\nSELECT * FROM dataset")
BUILD_DATASET_FROM_FILES_SQL = (_RECORDS + "," + _corpus_ctes(utterances="latest_lines",
                                                              dialogues="new_dialogues",
                                                              speakers="latest_speakers")
                                + _sequence_ctes() + "\nSELECT * FROM dataset")

# The model of the corpus as it is, applied to the validation examples of the refreshed data set.
COMPARE_REFRESHED_MODEL_SQL = (
    _RECORDS + f""",
old_weights AS ({_BASE}{_SPLIT} SELECT term, w FROM w),
old_prior AS ({_BASE}{_SPLIT} SELECT d FROM prior),""" + _corpus_ctes(
        utterances="up_utterances", dialogues="up_dialogues", speakers="up_speakers") + _sequence_ctes() + _SPLIT + f""",
old_words AS (SELECT pair_key, unnest({_tokens('context_text')}) AS term FROM split WHERE split = 'validation'),
old_sums AS (SELECT pair_key, sum(w) AS s FROM old_words JOIN old_weights USING (term) GROUP BY pair_key),
scores_old AS (SELECT pair_key, target, (SELECT d FROM old_prior) + coalesce(s, 0) AS score
               FROM split LEFT JOIN old_sums USING (pair_key) WHERE split = 'validation'),
scored_old AS (SELECT *, CASE WHEN score > 0 THEN 'pre_love' ELSE 'neutral' END AS prediction FROM scores_old)
SELECT 'old' AS model, * FROM (""" + _metrics("_old") + """)
UNION ALL SELECT 'new' AS model, * FROM (""" + _metrics() + ")")

# Per pair, how its example changed when the delivery was merged: the example build on the
# corpus as it is and on the merged corpus, compared in a full outer join.
_REFRESHED_EXAMPLES_SQL = (_RECORDS + "," + _corpus_ctes(utterances="up_utterances", dialogues="up_dialogues",
                                                         speakers="up_speakers")
                           + _sequence_ctes() + "\nSELECT * FROM examples")
EXAMPLE_CHANGES_AFTER_REFRESH_SQL = f"""
SELECT pair_key, change, label_before, label_after, evidence_before, evidence_after,
       context_ids_before, context_ids_after, context_text_before, context_text_after
FROM (
  SELECT coalesce(b.pair_key, a.pair_key) AS pair_key,
    CASE WHEN b.pair_key IS NULL THEN 'new'
         WHEN a.pair_key IS NULL THEN 'removed'
         WHEN b.label IS DISTINCT FROM a.label THEN 'relabelled'
         WHEN b.context_ids IS DISTINCT FROM a.context_ids
              OR b.context_text IS DISTINCT FROM a.context_text THEN 'context_changed'
         WHEN b.evidence IS DISTINCT FROM a.evidence THEN 'evidence_changed' END AS change,
    b.label AS label_before, a.label AS label_after, b.evidence AS evidence_before,
    a.evidence AS evidence_after, b.context_ids AS context_ids_before,
    a.context_ids AS context_ids_after, b.context_text AS context_text_before,
    a.context_text AS context_text_after
  FROM ({BUILD_EXAMPLES_SQL}) b FULL OUTER JOIN ({_REFRESHED_EXAMPLES_SQL}) a ON a.pair_key = b.pair_key
) WHERE change IS NOT NULL"""

# Examples of the dialogue-unit training set whose context lines another pair's example uses.
PAIR_CONTEXT_OVERLAP_SQL = ("WITH " + _corpus_ctes(dialogue_units=True)
                            + _sequence_ctes(lookback=4, order="line_no, line_ids") + f""",
sp AS (SELECT pair_key, context_ids,
              CASE WHEN {_draw('split', 'pair_key')} < 0.8 THEN 'train' ELSE 'validation' END AS split
       FROM kept),
units AS (SELECT pair_key, split, unnest(string_split(coalesce(context_ids, ''), ' | ')) AS unit FROM sp),
ids AS (SELECT DISTINCT pair_key, split, line_id
        FROM (SELECT pair_key, split, unnest(string_split(unit, ',')) AS line_id FROM units)
        WHERE line_id <> ''),
per_line AS (SELECT line_id, count(*) AS n_pairs, min(split) <> max(split) AS cross_split
             FROM ids GROUP BY line_id)
SELECT pair_key, split, count(*)::BIGINT AS n_context_lines,
       count(*) FILTER (WHERE n_pairs >= 2)::BIGINT AS n_shared_lines,
       count(*) FILTER (WHERE cross_split)::BIGINT AS n_cross_split_lines
FROM ids JOIN per_line USING (line_id)
GROUP BY pair_key, split
HAVING count(*) FILTER (WHERE n_pairs >= 2) > 0""")

TIME_TO_PHRASE_SQL = _q("""SELECT pos, n_said, n_at_risk,
  product(1 - n_said::DOUBLE / n_at_risk) OVER (ORDER BY pos) AS share_silent
  FROM (SELECT f.first_pos AS pos, count(*)::BIGINT AS n_said,
          (SELECT count(*) FROM fp p WHERE coalesce(p.first_pos, p.n_lines) >= f.first_pos)::BIGINT AS n_at_risk
        FROM fp f WHERE f.first_pos IS NOT NULL GROUP BY f.first_pos)""")
TELLING_WORDS_SQL = _q(f"""SELECT term, n_pre, n_neutral, log_odds, z,
  row_number() OVER (ORDER BY z DESC, term)::BIGINT AS rank
  FROM (SELECT term, n_pre, n_neutral, round(d, 6) + 0.0 AS log_odds,
          round(d / sqrt(1 / (n_pre + a) + 1 / (n_neutral + a)), 6) + 0.0 AS z
        FROM (SELECT *, CASE WHEN a < t THEN ln((n_pre + a) / (t_pre + t - n_pre - a))
                - ln((n_neutral + a) / (t_neutral + t - n_neutral - a)) END AS d
              FROM (SELECT *, n_pre + n_neutral AS a, sum(n_pre) OVER ()::DOUBLE AS t_pre,
                      sum(n_neutral) OVER ()::DOUBLE AS t_neutral, sum(n_pre + n_neutral) OVER ()::DOUBLE AS t
                    FROM (SELECT term, count(*) FILTER (WHERE label)::BIGINT AS n_pre,
                            count(*) FILTER (WHERE NOT label)::BIGINT AS n_neutral
                          FROM (SELECT label, unnest({_tokens('context_text')}) AS term FROM examples)
                          GROUP BY term))))""")


ORACLE_SQL: dict[str, str] = {
    "time_to_phrase": TIME_TO_PHRASE_SQL,
    "telling_words": TELLING_WORDS_SQL,
    "predict_next_trigger": PREDICT_NEXT_TRIGGER_SQL,
    "replay_predictions": REPLAY_PREDICTIONS_SQL,
    "compare_refreshed_model": COMPARE_REFRESHED_MODEL_SQL,
    "declaration_replies": DECLARATION_REPLIES_SQL,
    "explode_line_ids": EXPLODE_LINE_IDS_SQL,
    "line_ordinal": LINE_ORDINAL_SQL,
    "speaker_genders": SPEAKER_GENDERS_SQL,
    "gender_pair": GENDER_PAIR_SQL,
    "flag_phrase": FLAG_PHRASE_SQL,
    "pair_key": PAIR_KEY_SQL,
    "join_line_text": JOIN_LINE_TEXT_SQL,
    "merge_duplicate_lines": MERGE_DUPLICATE_LINES_SQL,
    "join_first_gender": JOIN_FIRST_GENDER_SQL,
    "join_second_gender": JOIN_SECOND_GENDER_SQL,
    "pair_turns": PAIR_TURNS_SQL,
    "filter_gender_pair": FILTER_GENDER_PAIR_SQL,
    "order_in_pair": ORDER_IN_PAIR_SQL,
    "first_trigger": FIRST_TRIGGER_SQL,
    "label_pairs": LABEL_PAIRS_SQL,
    "drop_opening_trigger": DROP_OPENING_TRIGGER_SQL,
    "positive_anchor": POSITIVE_ANCHOR_SQL,
    "random_anchor": RANDOM_ANCHOR_SQL,
    "context_window": CONTEXT_WINDOW_SQL,
    "trigger_evidence": TRIGGER_EVIDENCE_SQL,
    "concat_context": CONCAT_CONTEXT_SQL,
    "build_examples": BUILD_EXAMPLES_SQL,
    "class_counts": CLASS_COUNTS_SQL,
    "downsample_negatives": DOWNSAMPLE_NEGATIVES_SQL,
    "format_dataset": FORMAT_DATASET_SQL,
    "build_dataset": BUILD_DATASET_SQL,
    "write_dataset_csv": BUILD_DATASET_SQL,
    "context_length_counts": CONTEXT_LENGTH_COUNTS_SQL,
    "first_trigger_position_counts": FIRST_TRIGGER_POSITION_COUNTS_SQL,
    "gender_pair_counts": GENDER_PAIR_COUNTS_SQL,
    "top_pairs_by_lines": TOP_PAIRS_BY_LINES_SQL,
    "phrase_sweep_counts": PHRASE_SWEEP_COUNTS_SQL,
    "normalized_gender_dataset": NORMALIZED_GENDER_DATASET_SQL,
    "build_dialogue_dataset": BUILD_DIALOGUE_DATASET_SQL,
    "assemble_dialogues": ASSEMBLE_DIALOGUES_SQL,
    "dangling_line_ids": DANGLING_LINE_IDS_SQL,
    "orphan_lines": ORPHAN_LINES_SQL,
    "unknown_speakers": UNKNOWN_SPEAKERS_SQL,
    "conflicting_speakers": CONFLICTING_SPEAKERS_SQL,
    "conflicting_line_versions": CONFLICTING_LINE_VERSIONS_SQL,
    "shared_line_ids": SHARED_LINE_IDS_SQL,
    "corpus_quality_report": CORPUS_QUALITY_REPORT_SQL,
    "trigger_lines_by_movie": TRIGGER_LINES_BY_MOVIE_SQL,
    "movie_profile": MOVIE_PROFILE_SQL,
    "speaker_activity": SPEAKER_ACTIVITY_SQL,
    "approx_distinct_pairs_by_movie": APPROX_DISTINCT_PAIRS_BY_MOVIE_SQL,
    "events_pre_trigger_context": EVENTS_PRE_TRIGGER_CONTEXT_SQL,
    "approx_top_unigrams": APPROX_TOP_UNIGRAMS_SQL,
    "train_validation_split": TRAIN_VALIDATION_SPLIT_SQL,
    "top_unigrams": TOP_UNIGRAMS_SQL,
    "unigram_features": UNIGRAM_FEATURES_SQL,
    "train_classifier": TRAIN_CLASSIFIER_SQL,
    "score_examples": SCORE_EXAMPLES_SQL,
    "evaluate_classifier": EVALUATE_CLASSIFIER_SQL,
    "train_trigger_classifier": TRAIN_TRIGGER_CLASSIFIER_SQL,
    "vocabulary_size_comparison": VOCABULARY_SIZE_COMPARISON_SQL,
    "cross_validate_classifier": CROSS_VALIDATE_CLASSIFIER_SQL,
    "document_quality_classifier": DOCUMENT_QUALITY_CLASSIFIER_SQL,
    "scan_lines": SCAN_LINES_SQL,
    "scan_dialogues": SCAN_DIALOGUES_SQL,
    "scan_speakers": SCAN_SPEAKERS_SQL,
    "quarantine_records": QUARANTINE_RECORDS_SQL,
    "delivery_file_report": DELIVERY_FILE_REPORT_SQL,
    "ingest_corpus_records": INGEST_CORPUS_RECORDS_SQL,
    "upsert_utterances": UPSERT_UTTERANCES_SQL,
    "upsert_speakers": UPSERT_SPEAKERS_SQL,
    "append_dialogues": APPEND_DIALOGUES_SQL,
    "refresh_dataset": REFRESH_DATASET_SQL,
    "pair_context_overlap": PAIR_CONTEXT_OVERLAP_SQL,
    "example_changes_after_refresh": EXAMPLE_CHANGES_AFTER_REFRESH_SQL,
    "build_dataset_from_files": BUILD_DATASET_FROM_FILES_SQL,
}
