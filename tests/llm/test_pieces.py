import random

from sentencepiece import SentencePieceProcessor

from vitalake.llm.pieces import PieceCodec, decode_documents, encode_and_check, encode_documents

PARTS = ["a", "th", "the ", "in", " ", "  ", "\n", "\t", "é", " ", "1", "<s>", "中", "▁", "😀", "\x00", "."]


def test_codec_equals_the_library(tokenizer_dir):
    model = (tokenizer_dir / "piece_bpe_32k.model").read_bytes()
    library, codec, draw = SentencePieceProcessor(model_proto=model), PieceCodec(model), random.Random(2)
    texts = ["".join(draw.choice(PARTS) for _ in range(draw.randint(0, 16))) for _ in range(3000)]
    texts += ["ab" * 400 + "the" * 200, "a" * 1000]
    for text in texts:
        ids = library.encode(text)
        assert codec.encode(text, {}).tolist() == ids
        assert codec.decode(ids) == library.decode(ids)


def test_documents_come_back(make_docs, tokenizer_dir):
    model = (tokenizer_dir / "piece_bpe_32k.model").read_bytes()
    texts = [None, "", " lead and trail ", "line\n\nline", "same", "same", "long " * 20_000]
    encoded = encode_documents(make_docs(texts), model)
    decoded = decode_documents(encoded, model).orderBy("doc_id").collect()
    assert [r["text"] for r in decoded] == texts
    assert encode_documents(make_docs([]), model).count() == 0


def test_check_tells_which_texts_come_back(make_docs, tokenizer_dir):
    model = (tokenizer_dir / "piece_bpe_32k.model").read_bytes()
    docs = make_docs([None, "", "plain  text\n", "a\u2581b", "\u4e2d\U0001f600"])
    checked = encode_and_check(docs, model).orderBy("doc_id").collect()
    assert [r["restored"] for r in checked] == [None, True, True, False, True]
    assert [r["ids"] for r in checked] == [r["ids"] for r in encode_documents(docs, model).orderBy("doc_id").collect()]
