from rowsift.llm.word_encoder import WordEncoder, read_vocabulary, tokenizer_file


def test_a_word_is_encoded_once_among_many_others(monkeypatch):
    encoded = []
    monkeypatch.setattr(WordEncoder, "_encode_word", lambda self, word: (encoded.append(word), word.encode())[1])
    encoder = WordEncoder(read_vocabulary(tokenizer_file("byte_bpe_50k.json")))
    others = [" ".join(map(str, range(first, first + 1000))) for first in range(0, 600_000, 1000)]
    texts = ["often", *others, "often"]
    assert list(encoder.encode(texts)) == [text.encode() for text in texts]
    assert encoded.count("often") == 1
