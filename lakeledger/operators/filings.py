"""Filing documents: the raw filings table, clean text, word chunks, term
statistics, term-vector retrieval, chunk embeddings, financial table rows and
re-fetch changes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeledger.functions.text import collapse_space, html_to_text, terms
from lakeledger.operators.market import normalize_symbol

CHUNK_WORDS = 200
TOP_K = 10
FILING_COLUMNS = ("accession_no", "filing_id", "cik", "ticker", "form_type", "fetched_at",
                  "period_of_report", "source_url", "html")


def current_filings(fetches: DataFrame) -> DataFrame:
    """One row per accession number: the latest fetch (ties the greatest filing id)
    and the number of fetches. Reloading or reordering the same fetches gives
    the same table."""
    others = [c for c in FILING_COLUMNS if c != "accession_no"]
    return (fetches.groupBy("accession_no")
            .agg(F.max_by(F.struct(*others), F.struct("fetched_at", "filing_id")).alias("f"),
                 F.count("*").alias("n_fetches"))
            .select("accession_no", "f.*", "n_fetches"))


def upsert_filings(current: DataFrame, fetches: DataFrame, fetch_ids: DataFrame) -> DataFrame:
    """Apply new fetches to a raw filings table keyed by accession number.

    The newer fetch wins a key whichever order batches arrive in. ``fetch_ids``
    (accession_no, filing_id) lists every fetch so far, once, and gives the counts.
    """
    both = current.select(*FILING_COLUMNS).unionByName(current_filings(fetches).select(*FILING_COLUMNS))
    counts = fetch_ids.groupBy("accession_no").agg(F.count("*").alias("n_fetches"))
    return current_filings(both).drop("n_fetches").join(counts, "accession_no")


def filing_text_clean(filings: DataFrame) -> DataFrame:
    text = html_to_text(F.col("html"))
    return (filings.select("accession_no", "cik", "form_type", text.alias("text"))
            .withColumn("n_chars", F.length("text").cast("bigint")))


def filing_chunks(clean: DataFrame, words_per_chunk: int = CHUNK_WORDS) -> DataFrame:
    """Consecutive ``words_per_chunk``-word chunks of each filing's clean text.

    All chunks of a filing are cut from its word array inside the row
    (``transform`` over chunk numbers, then ``inline``), so the word array is
    never copied once per chunk.
    """
    words = clean.select("accession_no", F.when(F.col("text") != "", F.split("text", " "))
                         .otherwise(F.array().cast("array<string>")).alias("_w"))
    w = F.col("_w")
    n_chunks = F.ceil(F.size(w) / F.lit(words_per_chunk)).cast("int")
    chunks = F.when(n_chunks > 0, F.transform(F.sequence(F.lit(0), n_chunks - 1), lambda k: F.struct(
        k.alias("chunk_index"),
        F.array_join(F.slice(w, k * words_per_chunk + 1, words_per_chunk), " ").alias("chunk_text"),
        F.size(F.slice(w, k * words_per_chunk + 1, words_per_chunk)).alias("n_words"))))
    return words.select("accession_no", F.inline(F.coalesce(chunks, F.array().cast(
        "array<struct<chunk_index:int,chunk_text:string,n_words:int>>"))))


def chunk_terms(chunks: DataFrame) -> DataFrame:
    """Term counts of every chunk: (accession_no, chunk_index, term, cnt).

    All occurrences of a chunk's terms come from one input row, so the map-side
    partial aggregation collapses them before the shuffle.
    """
    return (chunks.select("accession_no", "chunk_index", F.explode(terms(F.col("chunk_text"))).alias("term"))
            .groupBy("accession_no", "chunk_index", "term").agg(F.count("*").alias("cnt")))


def chunk_vectors(chunks: DataFrame) -> DataFrame:
    """Chunk term counts with each chunk's Euclidean norm attached."""
    ct = chunk_terms(chunks)
    norms = ct.groupBy("accession_no", "chunk_index").agg(
        F.sqrt(F.sum(F.col("cnt") * F.col("cnt"))).alias("norm"))
    return ct.join(norms, ["accession_no", "chunk_index"])


def filing_term_stats(chunks: DataFrame) -> DataFrame:
    """Occurrences, chunks and filings per term (case-insensitive)."""
    return (chunk_terms(chunks).groupBy("term")
            .agg(F.sum("cnt").alias("total_count"), F.count("*").alias("n_chunks"),
                 F.count_distinct("accession_no").alias("n_filings")))


def query_vectors(queries: DataFrame) -> DataFrame:
    """Term vectors of a batch of ``(query_id, query_text)`` questions."""
    v = chunk_vectors(queries.select(F.col("query_id").alias("accession_no"), F.lit(0).alias("chunk_index"),
                                     F.col("query_text").alias("chunk_text")))
    return v.select(F.col("accession_no").alias("query_id"), "term", "cnt", F.col("norm").alias("qnorm"))


def _rank_top(scored: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "accession_no", "chunk_index")
    return (scored.where(F.col("score") > 0).withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int"), "accession_no", "chunk_index", "score"))


def _scores(chunk_terms: DataFrame, qv: DataFrame) -> DataFrame:
    """Exact cosine scores of the chunks in ``chunk_terms`` against the broadcast queries."""
    dots = (chunk_terms.join(F.broadcast(qv.select("query_id", "term", F.col("cnt").alias("qcnt"), "qnorm")),
                             "term")
            .groupBy("query_id", "accession_no", "chunk_index")
            .agg(F.sum(F.col("cnt") * F.col("qcnt")).alias("dot"), F.first("norm").alias("norm"),
                 F.first("qnorm").alias("qnorm")))
    return dots.select("query_id", "accession_no", "chunk_index",
                       (F.col("dot") / (F.col("norm") * F.col("qnorm"))).alias("score"))


def filing_retrieval_topk(chunks: DataFrame, queries: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` chunks most similar to each query by cosine of term-count vectors.

    Chunk terms meet the (broadcast) query batch by term, as in an inverted
    index; partial dot products are summed per query and chunk, and
    ``row_number() <= k`` lets Spark keep a per-partition top-k before ranking.
    """
    cv = chunk_vectors(chunks)
    return _rank_top(_scores(cv, query_vectors(queries)), k)


def passages_with_figures(found: DataFrame, chunks: DataFrame, filings: DataFrame, profiles: DataFrame) -> DataFrame:
    """The retrieved chunks ``found`` with their text, filing and the company's latest figures.

    Every passage stays; the figures are null where its filing names no company with a profile.
    """
    ticker = normalize_symbol(F.col("ticker")).alias("ticker")
    company = profiles.select(F.col("symbol").alias("ticker"), "company_name", "sector", "latest_annual_date", "annual_revenue",
                              "annual_net_income", "last_trade_date", "last_close")
    return (found.join(chunks.select("accession_no", "chunk_index", "chunk_text"), ["accession_no", "chunk_index"])
            .join(filings.select("accession_no", ticker, "form_type", "period_of_report"), "accession_no")
            .join(company, "ticker", "left")
            .select(*found.columns, "chunk_text", "ticker", "form_type", "period_of_report", *company.columns[1:]))


def approx_filing_retrieval(chunks: DataFrame, queries: DataFrame, k: int = TOP_K,
                            max_chunk_share: float = 0.05, min_pruned_chunks: int = 1000) -> DataFrame:
    """Top-``k`` retrieval that scores only chunks sharing a selective query term when that is safe.

    Terms held by more than ``max_chunk_share`` of all chunks and by more than
    ``min_pruned_chunks`` chunks are frequent; they do not nominate candidates,
    which removes most query-chunk pairs on large filing sets. Candidates are
    scored exactly over all their terms. A chunk sharing only frequent terms
    with the query has cosine at most ``|q_F| / |q|`` (Cauchy-Schwarz over the
    query's frequent part ``q_F``); a query whose ``k``-th candidate score
    reaches that bound is answered from the candidates, any other query is
    scored exactly over all chunks. Answers are therefore never worse than
    the exact top-``k``, and cheaper whenever the bound holds.
    """
    cv = chunk_vectors(chunks)
    qv = query_vectors(queries)
    n_chunks = chunks.count()
    limit = max(float(min_pruned_chunks), max_chunk_share * n_chunks)
    df = cv.groupBy("term").agg(F.count("*").alias("_df"))
    q_df = qv.join(df, "term", "left").withColumn("_frequent", F.coalesce(F.col("_df"), F.lit(0)) > F.lit(limit))
    bound = (q_df.groupBy("query_id")
             .agg(F.sqrt(F.sum(F.when(F.col("_frequent"), F.col("cnt") * F.col("cnt")).otherwise(0)))
                  .alias("_qf"), F.first("qnorm").alias("_qn"))
             .select("query_id", (F.col("_qf") / F.col("_qn")).alias("_bound")))
    nominating = q_df.where(~F.col("_frequent")).select("query_id", "term")
    candidates = (cv.select("accession_no", "chunk_index", "term")
                  .join(F.broadcast(nominating), "term")
                  .select("query_id", "accession_no", "chunk_index").distinct())
    cand_terms = cv.join(candidates.select("accession_no", "chunk_index").distinct(),
                         ["accession_no", "chunk_index"], "left_semi")
    scored = _scores(cand_terms, qv).join(candidates, ["query_id", "accession_no", "chunk_index"], "left_semi")
    top = _rank_top(scored, k)
    kth = top.groupBy("query_id").agg(F.count("*").alias("_n"), F.min("score").alias("_kth"))
    safe = (bound.join(kth, "query_id", "left")
            .where((F.col("_bound") == 0) | ((F.col("_n") == k) & (F.col("_kth") >= F.col("_bound"))))
            .select("query_id"))
    rest = qv.join(safe, "query_id", "left_anti")
    exact = _rank_top(_scores(cv, rest), k)
    return top.join(safe, "query_id", "left_semi").unionByName(exact)


#: A text-embedding model: one vector for each text of a batch.
Embed = Callable[[Sequence[str]], Sequence[Sequence[float]]]


def hashed_embeddings(chunks: DataFrame, dims: int = 256) -> DataFrame:
    """The chunks with ``embedding``: feature hashing of their terms, L2-normalized (JVM-side)."""
    from pyspark.ml.feature import HashingTF, Normalizer
    from pyspark.ml.functions import vector_to_array
    t = chunks.withColumn("_terms", terms(F.col("chunk_text")))
    tf = HashingTF(inputCol="_terms", outputCol="_tf", numFeatures=dims).transform(t)
    norm = Normalizer(inputCol="_tf", outputCol="_v", p=2.0).transform(tf)
    return norm.select(*chunks.columns, vector_to_array("_v", "float32").alias("embedding"))


def embed_chunks(chunks: DataFrame, embed: Embed | None = None) -> DataFrame:
    """The chunks with ``embedding``: their vectors by the model ``embed``, or hashed terms without one.

    The model is called once per Arrow batch inside the executors, so it loads once per worker.
    """
    if embed is None:
        return hashed_embeddings(chunks)

    def run(batches):
        for pdf in batches:
            yield pdf.assign(embedding=[list(map(float, v)) for v in embed(list(pdf["chunk_text"]))])

    schema = T.StructType([*chunks.schema.fields, T.StructField("embedding", T.ArrayType(T.FloatType()))])
    return chunks.mapInPandas(run, schema)


CELL_NUMBER = r"^\(?[+-]?(\d+\.?\d*|\.\d+)\)?$"


def filing_financial_tables(filings: DataFrame) -> DataFrame:
    """Label and amount of every two-cell table row of each filing."""
    tables = filings.select("accession_no", F.posexplode(
        F.regexp_extract_all("html", F.lit(r"(?is)<table\b.*?</table\s*>"), 0)).alias("table_index", "_t"))
    rows = tables.select("accession_no", "table_index", F.posexplode(
        F.regexp_extract_all("_t", F.lit(r"(?is)<tr\b.*?(?:</tr\s*>|(?=<tr\b)|$)"), 0)).alias("row_index", "_r"))
    cells = rows.select("accession_no", "table_index", "row_index",
                        F.regexp_extract_all("_r", F.lit(r"(?is)<td\b[^>]*>(.*?)</td\s*>"), 1).alias("_c"))
    two = cells.where(F.size("_c") == 2).select(
        "accession_no", "table_index", "row_index",
        html_to_text(F.col("_c")[0]).alias("label"),
        html_to_text(F.col("_c")[1]).alias("_a"))
    raw = F.regexp_replace("_a", r"[,\s]", "")
    negative = raw.startswith("(") & raw.endswith(")")
    body = F.regexp_replace(raw, r"^\((.*)\)$", "$1")
    number = F.when(raw.rlike(CELL_NUMBER) & (negative | ~(raw.startswith("(") | raw.endswith(")"))),
                    body.try_cast("decimal(38,6)"))
    amount = F.when(negative, -number).otherwise(number)
    return two.select("accession_no", F.col("table_index").cast("int"), F.col("row_index").cast("int"),
                      "label", amount.cast("decimal(38,6)").alias("amount"))


#: The statements that each form reports on.
REPORTED_IN = {"10-K": "ANNUAL", "10-K/A": "ANNUAL", "10-Q": "QUARTERLY"}


def reconcile_filings(statements: DataFrame, filings: DataFrame) -> DataFrame:
    """Each statement beside the filing for its period, and how far revenue and net income differ.

    The filing is the company's latest fetched one of the matching form and calendar month. Only filings
    that a statement is paired with have their tables read. Every statement stays, with nulls where there is no filing.
    """
    match = ["_ticker", "_month", "report_type"]
    own = statements.select("ticker", "fiscal_date_ending", "report_type", "total_revenue", "net_income",
                            normalize_symbol(F.col("ticker")).alias("_ticker"),
                            F.trunc("fiscal_date_ending", "month").alias("_month"))
    reported = F.create_map(*[F.lit(x) for pair in REPORTED_IN.items() for x in pair])
    latest = (filings.where(F.col("form_type").isin(*REPORTED_IN))
              .select("accession_no", "fetched_at", normalize_symbol(F.col("ticker")).alias("_ticker"),
                      F.trunc("period_of_report", "month").alias("_month"), reported[F.col("form_type")].alias("report_type"))
              .groupBy(*match).agg(F.max_by("accession_no", F.struct("fetched_at", "accession_no")).alias("accession_no")))
    paired = own.join(latest, match, "left")
    amounts = filing_financial_tables(filings.join(paired.select("accession_no"), "accession_no", "left_semi")).where("amount is not null")
    first = lambda label: F.min_by("amount", F.when(F.lower("label") == label, F.struct("table_index", "row_index")))
    figures = amounts.where(F.lower("label").isin("total revenue", "net income")).groupBy("accession_no").agg(
        first("total revenue").alias("filing_revenue"), first("net income").alias("filing_net_income"))
    gap = lambda a, b: F.try_subtract(F.col(a), F.col(b)).cast("decimal(38,6)")
    return paired.join(figures, "accession_no", "left").select(
        "ticker", "fiscal_date_ending", "report_type", "accession_no",
        "total_revenue", "filing_revenue", gap("total_revenue", "filing_revenue").alias("revenue_gap"),
        "net_income", "filing_net_income", gap("net_income", "filing_net_income").alias("net_income_gap"))


def filing_refetch_changes(fetches: DataFrame) -> DataFrame:
    """Accessions fetched more than once, and whether the content really changed."""
    repeated = fetches.groupBy("accession_no").count().where(F.col("count") >= 2).select("accession_no")
    rows = fetches.join(repeated, "accession_no", "left_semi").select(
        "accession_no", "fetched_at", "html", collapse_space(F.col("html")).alias("_text"))
    html_kinds = rows.groupBy("accession_no").agg(
        F.count("*").alias("n_fetches"), F.count_distinct("html").alias("n_distinct_html"),
        F.min("fetched_at").alias("first_fetched_at"), F.max("fetched_at").alias("last_fetched_at"))
    text_kinds = rows.groupBy("accession_no").agg(F.count_distinct("_text").alias("n_distinct_text"))
    return (html_kinds.join(text_kinds, "accession_no")
            .select("accession_no", "n_fetches", "n_distinct_html", "n_distinct_text", "first_fetched_at",
                    "last_fetched_at", (F.col("n_distinct_text") > 1).alias("content_changed")))


# Reference SQL (DuckDB) for the filings table and re-fetch changes, used by the tests.
INGEST_FILINGS_SQL = """
SELECT accession_no, filing_id, cik, ticker, form_type, fetched_at, period_of_report, source_url, html,
       n_fetches
FROM (SELECT *, row_number() OVER (PARTITION BY accession_no ORDER BY fetched_at DESC, filing_id DESC) AS rn,
             count(*) OVER (PARTITION BY accession_no) AS n_fetches
      FROM sec_filings)
WHERE rn = 1
"""

FILING_REFETCH_CHANGES_SQL = """
SELECT accession_no, count(*) AS n_fetches, count(DISTINCT html) AS n_distinct_html,
       count(DISTINCT trim(regexp_replace(html, '\\s+', ' ', 'g'))) AS n_distinct_text,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       count(DISTINCT trim(regexp_replace(html, '\\s+', ' ', 'g'))) > 1 AS content_changed
FROM sec_filings GROUP BY accession_no HAVING count(*) >= 2
"""
