"""The corpus pipeline as a whole, over documents made up for the test."""

import random

from corpus_pipeline import STAGES, run

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_all_stages(spark, tmp_path):
    rng = random.Random(8)
    prose = lambda: " ".join("".join(rng.choice("aeilmnorst") for _ in range(rng.randint(3, 8))) for _ in range(60))
    texts = [prose() + (" dreadful dreadful" if i % 10 == 0 else "") for i in range(400)]
    copied, near = texts[1], " ".join([*texts[2].split()[:-1], "changed"])
    texts += [copied, copied.upper(), near, None, ""]
    rows = [(i, t, "en", "one", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, 1, int(i % 10 == 0)) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert [name for name, _ in STAGES] == ["toxicity", "exact_dedup", "near_dedup", "source_mix", "tokens"]
    kept = [r.doc_id for r in run(spark, str(tmp_path)).collect()]
    # One source is its own target, so every clean document stays once; of copies, one does.
    assert len(kept) == len(set(kept))
    toxic = set(range(0, 400, 10))
    assert not toxic & set(kept)
    assert set(range(3, 400)) - toxic <= set(kept)
    assert len({1, 400, 401} & set(kept)) == len({2, 402} & set(kept)) == len({403, 404} & set(kept)) == 1
