"""References of the quality rules: how texts and the list of good ids meet."""

from campaignlens.llm import quality_rules


def test_the_list_of_good_ids_is_not_sent_whole_to_every_task(spark, monkeypatch, capsys):
    # Texts made up for the test.
    texts = spark.createDataFrame([(1, "one two two", "en"), (2, "three", "en"), (3, "eins", "de")], "doc_id long, text string, lang string")
    write = quality_rules.materialize
    monkeypatch.setattr(quality_rules, "materialize", lambda frame, label: frame.explain() or write(frame, label))
    found = quality_rules.fit_references(texts, texts.where("doc_id <> 2").select("doc_id"))
    assert [(r.lang, r.n_words, r.n_chars) for r in found] == [("de", 1, 4), ("en", 3, 11)]
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
