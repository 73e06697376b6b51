from tokenizers import Tokenizer

from vitalake.llm.token_counts import count_tokens


def test_counts_equal_the_tokenizer(make_docs, tokenizer_dir):
    path = tokenizer_dir / "byte_bpe_50k.json"
    texts = [
        None, "", " ", "Hello  world\n\n it's 42%!", "<|endoftext|>", "a<|endoftext|> b <|endoftext|><|endoftext|>",
        "é　ñ 中文 😀 \x00 ​", "word " * 3000, "x" * 5000, "Hello world", "Hello world",
    ]
    tokenizer = Tokenizer.from_file(str(path))
    expected = [(len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False))) for t in texts]
    for common in (3, 1000):  # with and without pre-tokens left to the join
        rows = count_tokens(make_docs(texts), path.read_text("utf-8"), common).orderBy("doc_id").collect()
        assert [(r["n_bytes"], r["n_tokens"]) for r in rows] == expected


def test_empty_table(make_docs, tokenizer_dir):
    model = (tokenizer_dir / "byte_bpe_50k.json").read_text("utf-8")
    assert count_tokens(make_docs([]), model).count() == 0
