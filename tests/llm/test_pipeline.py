import random

import corpus_pipeline
from smogcast.llm.tables import read_table


def test_every_stage_takes_effect_and_clean_documents_stay(spark, save):
    # prose, an insult and a benchmark item made up for the test
    rng = random.Random(4)
    prose = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(n))
    insult, question, shared = "you worthless stupid idiot moron", prose(14), prose(60)
    docs = [(i, f"{prose(80)} {insult * (i % 10 == 0)}", "en", "ab"[i % 2], 0) for i in range(100)]
    docs += [(200, docs[7][1], "en", "a", 0), (201, f"{docs[9][1]} more", "en", "b", 0), (202, f"{prose(30)} {question} {prose(30)}", "en", "a", 0),
             (203, f"{prose(40)} {shared}", "en", "a", 0), (204, f"{shared} {prose(40)}", "en", "b", 0), (205, None, None, None, None)]
    save("documents", docs, "doc_id long, text string, lang string, source string, n_chars long")
    save("labels", [(i, 1, int(i % 10 == 0)) for i in range(100)], "doc_id long, quality int, toxic int")
    folder = save("benchmark", [(1, question)], "item_id long, text string")
    frame, seen = read_table(spark, folder, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        frame = stage(spark, frame, folder)
        seen[name] = {r.doc_id: r.text for r in frame.collect()}
        assert frame.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    toxic, copies, cut, clean = seen.values()
    assert set(toxic) == {i for i in range(100) if i % 10} | set(range(200, 206))
    assert set(toxic) - set(copies) in ({200, 201}, {7, 201}, {200, 9}, {7, 9})
    assert shared in cut[203] and len(cut[204]) < len(docs[-2][1]) - 300
    assert set(cut) - set(clean) == {202}
    assert corpus_pipeline.run(spark, folder).count() > 0
