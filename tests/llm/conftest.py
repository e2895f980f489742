import pytest
from tokenizers import Tokenizer

from linernotes.llm.tokenizing import WORD_TOKENIZER, tokenizer_path
from tests.llm.made_up_corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    write_corpus,
)


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text("long", 30_000),
        "word " * 5_000,
        "x" * 20_000,
    ]
    texts += [
        replace_random_words(generate_text(n % 4, 120), n, n % 3) for n in range(24)
    ]
    docs = [
        (7 * n - 40, text, None, None if n % 5 else "a/b")
        for n, text in enumerate(texts)
    ]
    urls = [
        None,
        "",
        "no scheme",
        "://",
        "HTTP://WWW.Example.COM/en/1",
        "x://example.com:80/en/",
    ]
    vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, 2.0],
        [2.0, 4.0],
        [float("nan"), 1.0],
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=docs[::-1],
        labels=[
            (row[0], (None, 1, 1, 0)[n % 4], (0, None)[n % 2])
            for n, row in enumerate(docs)
        ],
        pages=enumerate(urls),
        embeddings=enumerate(vectors),
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(scope="session", params=["sample_dir", "odd_corpus", "empty_corpus"])
def any_corpus(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def tokenizer_file():
    return tokenizer_path(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def ids_of(tokenizer_file):
    """Return a reference encoder that maps a full text to token IDs using ``tokenizers``."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
