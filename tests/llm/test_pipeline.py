"""The pipeline on a small made-up corpus with one document for each reason to go."""

import random

import corpus_pipeline


def test_stages(spark, tmp_path):
    draw = random.Random(2)
    vocabulary = [f"{a}{b}" for a in ("ka", "lo", "mi", "ne", "su") for b in ("ra", "ti", "vo", "den", "gas", "pel")]

    def prose(n=120):
        words = draw.choices(vocabulary, k=n)
        return ". ".join(" ".join(words[i:i + 12]).capitalize() for i in range(0, n, 12)) + "."

    texts = {i: prose() for i in range(60)}
    labels = [(i, 1) for i in range(40)]
    for i in range(100, 130):
        texts[i] = prose().replace(" ", "!! ").upper()
        labels.append((i, 0))
    item = prose(24)
    texts |= {200: None, 201: "Too short.", 202: "Home | News | Sport\n" * 60, 203: texts[3], 204: texts[4] + " End.",
              205: prose(60) + "\n" + item + "\n" + prose(60), 206: prose(60) + "\nAll rights reserved.\n" + prose(60)}
    rows = [(i, t, None, "s", len(t or "")) for i, t in texts.items()]
    for name, data, schema in (
            ("documents", rows, "doc_id long, text string, lang string, source string, n_chars long"),
            ("labels", labels, "doc_id long, quality int"), ("benchmark", [(1, item)], "item_id long, text string")):
        spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns, left = docs.schema, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert [(f.name, f.dataType) for f in docs.schema] == [(f.name, f.dataType) for f in columns]
        left[name] = {r.doc_id: r for r in docs.collect()}
    clean = {*range(60), 206}
    assert clean | {203, 204, 205} <= set(left["quality rules"]) and not {200, 201, 202} & set(left["quality rules"])
    cleaned = left["quality rules"][206]
    assert "rights" not in cleaned.text and cleaned.n_chars == len(cleaned.text)
    assert set(left["quality classifier"]) == clean | {203, 204, 205}
    assert set(left["near duplicates"]) == clean | {205}
    assert set(left["benchmark decontamination"]) == clean

    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in encoded} == clean and all(r.lossless and r.n_tokens == len(r.ids) for r in encoded)
