"""SentencePiece ids and spans against the library itself."""

import os

import numpy as np
import pytest

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
TEXTS = [None, "", " ", "  two  blanks ", "▁a ▁▁ b▁", "日本語テキスト abc", "tab\tand\n\nlines", "zero\x00byte 😀é", "long " * 30_000, "x" * 5_000]


def test_ids_and_decoded_texts_are_the_librarys(spark):
    from sentencepiece import SentencePieceProcessor

    from pitwall.llm.pieces import encode_pieces

    docs = spark.createDataFrame([(i, t, "x", "x") for i, t in enumerate(TEXTS + TEXTS)], "doc_id long, text string, ids string, ends string")
    model = SentencePieceProcessor(model_file=MODEL)
    rows = encode_pieces(docs, MODEL).collect()
    assert len(rows) == 2 * len(TEXTS)
    for row in rows:
        text = (TEXTS + TEXTS)[row.doc_id] or ""
        ids = model.encode(text, add_bos=True, add_eos=True)
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.decoded == model.decode(ids)
        # the spans cover the text from end to end, and each shows what its piece stands for
        assert len(row.ends) == len(ids) and row.ends == sorted(row.ends) and row.ends[-1] == len(text.encode())
        for i in range(1, min(len(ids) - 1, 200)):
            if not model.is_byte(ids[i]):
                covered = text.encode()[row.ends[i - 1] : row.ends[i]].decode()
                # the first piece begins with a space that the text lacks
                assert model.id_to_piece(ids[i]).removeprefix("▁" if i == 1 else "") == covered.replace(" ", "▁")
    assert encode_pieces(docs.limit(0), MODEL).count() == 0


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nmt_nfkc_cf", "nfkc", "identity"])
@pytest.mark.parametrize("trims", [True, False])
def test_normal_forms_follow_the_compiled_map(rule, trims):
    from sentencepiece import SentencePieceNormalizer

    from pitwall.llm.pieces import Normalizer

    theirs = SentencePieceNormalizer(rule_name=rule, add_dummy_prefix=True, escape_whitespaces=True, remove_extra_whitespaces=trims)
    ours = Normalizer(theirs.serialized_model_proto())
    for text in ["", " ", " Ａb  ﬁ ", "ẛ̣ ＡＢＣ", "é   x", "① ㍿ ｶﾞ", "a\tb\n c ", "Straße ÀÉ é", "plain words"]:
        normal, source = ours(text.encode())
        assert normal.decode() == theirs.normalize(text)
        assert len(source) == len(normal) + 1 and (np.diff(source) >= 0).all() and source[-1] <= len(text.encode())


def test_spans_name_the_source_of_replaced_characters():
    from sentencepiece import SentencePieceNormalizer

    from pitwall.llm.pieces import Normalizer

    normal, source = Normalizer(SentencePieceNormalizer(rule_name="nfkc").serialized_model_proto())("aﬁ b".encode())
    at = normal.index(b"fi")
    assert source[at : at + 3].tolist() == [1, 1, 4]
