"""The corpus pipeline from documents to token sequences.  All texts are made up for the test."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

from tokenizers import Tokenizer

import corpus_pipeline


def test_clean_texts_arrive_whole_in_full_sequences(spark, tmp_path):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(3, 9))) for _ in range(2000)]
    texts = {i: " ".join(rng.choices(words, k=rng.randint(20, 400))) for i in range(600)}
    toxic = {i for i in texts if i % 6 == 0}
    for i in toxic:
        texts[i] += " " + " ".join(rng.choices(["zzrude", "zzvile", "zzfoul"], k=12))
    copied, near = 1, 7
    long = 5
    texts[long] = " ".join(rng.choices(words, k=3000))
    texts[near] = " ".join(rng.choices(words, k=4000))
    texts |= {1000: texts[copied].upper(), 1001: texts[near] + " more"}
    docs = [(i, t, "rare" if i % 20 == 1 else "common") for i, t in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i in toxic)) for i in texts], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    rows, sequences = defaultdict(list), defaultdict(list)
    for p in sorted(pieces, key=lambda p: p.piece):
        rows[p.doc_id, p.row_id] += p.tokens
        sequences[p.sequence_id].append((p.offset, len(p.tokens)))
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for (i, _), ids in rows.items():
        assert ids == plain.encode(texts[i], add_special_tokens=False).ids + [2]
    times = Counter(i for i, _ in rows)
    assert set(times) == set(texts) - toxic - {1000, 1001}
    assert {times[i] for i in times if i % 20 != 1} == {1}
    assert {times[i] for i in times if i % 20 == 1} == {2}
    assert sorted(sequences) == list(range(len(sequences)))
    assert sum(n for x in sequences.values() for _, n in x) > 0.95 * 1024 * (len(sequences) - 1)
