from nextpick.plans import retrieval


def test_reranking_needs_no_window_or_hash_shuffle(spark, small_dir, capsys):
    retrieval.retrieve_then_rank(spark, small_dir).explain()
    rerank_plan, found, _ = capsys.readouterr().out.partition("MapInArrow")
    assert (
        found
        and "Window" not in rerank_plan
        and "Exchange hashpartitioning" not in rerank_plan
    )
