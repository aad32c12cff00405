"""Every stage of the corpus pipeline takes effect on made-up documents, odd rows included."""

import corpus_pipeline
from beatgrid.session import fresh_folder

PROSE = [" ".join(f"w{(k * 37 + j * j * (k + 3)) % 4001}" for j in range(300)) + "." for k in range(6)]


def test_stages_in_order(spark):
    secret = "password = " + "Zq81kLmNp0Rs"  # invented for this test
    rows = [(k, text, "en", "a", len(text)) for k, text in enumerate(PROSE)]
    rows += [(10, PROSE[0].replace(" ", "  "), "en", "b", 0), (11, PROSE[1] + " more", "en", "b", 0), (12, None, None, None, None),
             (13, "too short", "en", "b", 9), (None, PROSE[2], None, "b", 0), (14, PROSE[3][:900] + " " + secret, "en", "c", 0)]
    folder = fresh_folder(spark, "pipeline_test")
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    current, kept = docs, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        current = stage(spark, current, folder)
        assert current.columns == docs.columns
        kept.append({r.doc_id: r.text for r in current.collect()})
    assert set(kept[0]) == {*range(6), 10, 11, None, 14}
    assert set(kept[1]) == {*range(1, 6), 10, 11, 14}
    assert set(kept[2]) == {*range(1, 6), 10, 14}
    assert kept[3][14].endswith(" [secret]") and kept[3][2] == PROSE[2]
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} == set(kept[2])
