from warta.jobs import articles, crawl, text_stages


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_preprocessing_has_no_python_udf_and_no_keyed_shuffle(spark, sf001):
    plan = plan_of(text_stages.preprocess_articles(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "hashpartitioning" not in plan


def test_sentiment_scan_reads_only_the_columns_it_needs(spark, sf001):
    plan = plan_of(articles.sentiment_counts(spark, sf001))
    assert "ReadSchema: struct<article_id:bigint,title:string,content:string>" in plan or \
        "ReadSchema: struct<title:string,content:string>" in plan


def test_extraction_parses_in_arrow_batches_and_shuffles_only_to_dedup(spark, sf001):
    from warta.operators.extract import extract_articles
    from warta.sources.tables import article_pages
    plan = plan_of(extract_articles(article_pages(spark, sf001)))
    assert "MapInArrow" in plan
    assert plan.count("hashpartitioning") == 1
    assert "BatchEvalPython" not in plan


def test_quota_uses_a_window_group_limit(spark, sf001):
    df = crawl.newest_articles(spark, sf001)
    text = df._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in text
