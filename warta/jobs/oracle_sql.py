"""Shared DuckDB fragments for the SQL statements of the jobs.

They restate, in DuckDB's dialect, the text rules of the article pipeline so
that the tests can check the Spark jobs against an independent engine.
"""

from warta.functions.dates import ENGLISH_DAYS, ENGLISH_MONTHS, INDONESIAN_DAYS, INDONESIAN_MONTHS
from warta.functions.sentiment import NEGATIVE_WORDS, POSITIVE_WORDS
from warta.functions.text import ENGLISH_STOP_WORDS


def sql_list(words) -> str:
    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in words) + "]"


WS = r"[ \t\n\v\f\r]"


def strip_sql(x: str) -> str:
    return rf"regexp_replace({x}, '[^a-zA-Z0-9 \t\n\v\f\r]', '', 'g')"


def tokenize_sql(x: str) -> str:
    s = f"lower(coalesce({x}, ''))"
    tail = f"regexp_replace({s}, '{WS}+$', '')"
    return (f"(CASE WHEN {s} = '' THEN [''] WHEN {tail} = '' THEN []::VARCHAR[] "
            f"ELSE string_split_regex({tail}, '{WS}') END)")


def remove_stop_sql(tokens: str) -> str:
    return f"list_filter({tokens}, lambda t: NOT list_contains({sql_list(ENGLISH_STOP_WORDS)}, lower(t)))"


def filter_text_sql(x: str) -> str:
    return f"array_to_string({remove_stop_sql(tokenize_sql(strip_sql(x)))}, ' ')"


def filtered_words_sql(title: str, content: str) -> str:
    return (f"concat_ws(' ', nullif(trim({title}), ''), nullif(trim({content}), ''))")


def sentiment_sql(x: str) -> str:
    t = f"lower(coalesce({x}, ''))"
    pos = " OR ".join(f"contains({t}, '{w}')" for w in POSITIVE_WORDS)
    neg = " OR ".join(f"contains({t}, '{w}')" for w in NEGATIVE_WORDS)
    return f"(CASE WHEN {pos} THEN 'positive' WHEN {neg} THEN 'negative' ELSE 'neutral' END)"


ISO_RE = r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d)"
PAGE_RE = r"([A-Za-z]+), (\d{1,2}) ([A-Za-z]+) (\d{4}) (\d{2}):(\d{2}) WIB"


def parse_time_sql(x: str) -> str:
    def g(i):
        return f"regexp_extract({x}, '^{PAGE_RE}$', {i})"
    month = (f"coalesce(list_position({sql_list(ENGLISH_MONTHS)}, lower({g(3)})), "
             f"list_position({sql_list(INDONESIAN_MONTHS)}, lower({g(3)})))")
    page_text = (f"printf('%04d-%02d-%02d %02d:%02d:00', {g(4)}::INT, {month}, {g(2)}::INT, "
                 f"{g(5)}::INT, {g(6)}::INT)")
    return (f"(CASE WHEN regexp_full_match({x}, '{ISO_RE}') "
            f"THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') "
            f"WHEN regexp_full_match({x}, '{PAGE_RE}') "
            f"AND list_contains({sql_list(ENGLISH_DAYS + INDONESIAN_DAYS)}, lower({g(1)})) "
            f"AND {month} IS NOT NULL "
            f"THEN try_strptime({page_text}, '%Y-%m-%d %H:%M:%S') END)")


def date_key_sql(x: str) -> str:
    return f"coalesce(strftime({parse_time_sql(x)}, '%Y-%m-%d %H:%M:%S'), {x}, '')"


def site_sql(url: str) -> str:
    return f"lower(nullif(regexp_extract({url}, '^https://([^/]*)', 1), ''))"


def share_sql(n: str, total: str) -> str:
    """Exact half-even rounding of 100 * n / total to one decimal."""
    q = f"(({n}) * 1000 // ({total}))"
    r2 = f"((({n}) * 1000 - {q} * ({total})) * 2)"
    return (f"(CASE WHEN {r2} > ({total}) THEN {q} + 1 "
            f"WHEN {r2} = ({total}) AND {q} % 2 = 1 THEN {q} + 1 ELSE {q} END) / 10.0")


FILTERED_CTE = f"""filtered AS (
  SELECT article_id, url, date_time,
         {filtered_words_sql(filter_text_sql('title'), filter_text_sql('content'))} AS filtered_words
  FROM stored_articles
), labelled AS (
  SELECT article_id, url, date_time, {sentiment_sql('filtered_words')} AS sentiment FROM filtered
)"""


_M = "4294967295::UBIGINT"


def _mul(a: str, c: str) -> str:
    return f"((({a}) * {c}::UBIGINT) & {_M})"


def _rotl(x: str, r: int) -> str:
    return f"(((({x}) << {r}) | (({x}) >> {32 - r})) & {_M})"


def _mix_k(k: str) -> str:
    return _mul(_rotl(_mul(k, "3432918353"), 15), "461845907")


def _byte(t: str, i: str) -> str:
    return f"ascii(substr({t}, {i}, 1))::UBIGINT"


def hashed_terms_ctes(terms_query: str, num_features: int = 1000) -> str:
    """CTEs ending in ``buckets(term, bucket)``: standard MurmurHash3 x86-32
    (seed 42) of each ASCII term, as a signed int, modulo ``num_features``
    as a non-negative value -- the bucket rule of Spark ML's HashingTF."""
    t = "term"
    blocks = (f"list_transform(range(length({t}) // 4), lambda i: {_byte(t, '4*i+1')} | "
              f"({_byte(t, '4*i+2')} << 8) | ({_byte(t, '4*i+3')} << 16) | "
              f"({_byte(t, '4*i+4')} << 24))")
    step = f"((({_rotl('xor(h, ' + _mix_k('k') + ')', 13)}) * 5 + 3864292196) & {_M})"
    aligned = f"((length({t}) // 4) * 4)"
    tail = (f"(CASE WHEN length({t}) % 4 >= 1 THEN {_byte(t, aligned + '+1')} ELSE 0::UBIGINT END"
            f" | CASE WHEN length({t}) % 4 >= 2 THEN {_byte(t, aligned + '+2')} << 8"
            f" ELSE 0::UBIGINT END"
            f" | CASE WHEN length({t}) % 4 >= 3 THEN {_byte(t, aligned + '+3')} << 16"
            f" ELSE 0::UBIGINT END)")
    return f"""hterms AS ({terms_query}),
h1 AS (SELECT term, xor(xor(list_reduce({blocks}, lambda h, k: {step}, 42::UBIGINT),
                            {_mix_k('tail_k')}), length(term)::UBIGINT) AS h
       FROM (SELECT term, {tail} AS tail_k FROM hterms)),
h2 AS (SELECT term, xor(h, h >> 16) AS h FROM h1),
h3 AS (SELECT term, {_mul('h', '2246822507')} AS h FROM h2),
h4 AS (SELECT term, xor(h, h >> 13) AS h FROM h3),
h5 AS (SELECT term, {_mul('h', '3266489909')} AS h FROM h4),
h6 AS (SELECT term, xor(h, h >> 16) AS h FROM h5),
buckets AS (
  SELECT term, ((((CASE WHEN h >= 2147483648 THEN h::BIGINT - 4294967296 ELSE h::BIGINT END)
                  % {num_features}) + {num_features}) % {num_features})::INT AS bucket
  FROM h6)"""


TFIDF_CTES = f"""{FILTERED_CTE}, toks AS (
  SELECT article_id, unnest({tokenize_sql('filtered_words')}) AS term FROM filtered
), {hashed_terms_ctes('SELECT DISTINCT term FROM toks')},
tf AS (
  SELECT t.article_id, b.bucket, count(*)::DOUBLE AS count
  FROM toks t JOIN buckets b USING (term) GROUP BY ALL
), idf AS (
  SELECT r.range::INT AS bucket, coalesce(d.doc_freq, 0)::BIGINT AS doc_freq,
         ln(((SELECT count(*) FROM stored_articles) + 1.0) / (coalesce(d.doc_freq, 0) + 1.0))
           AS idf
  FROM range(1000) r
  LEFT JOIN (SELECT bucket, count(*) AS doc_freq FROM tf GROUP BY bucket) d
    ON d.bucket = r.range
), w AS (
  SELECT tf.article_id, tf.bucket, tf.count * idf.idf AS weight FROM tf JOIN idf USING (bucket)
)"""
