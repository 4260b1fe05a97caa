"""Generate synthetic training tokens for the secret model when no hand-labelled data is available."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.arrays import let, string_array
from forecourt.llm.frames import sanitize_text
from forecourt.llm.secrets import TOKEN_CHARACTER

# Words that are common in source code identifiers, regardless of the corpus language.
PROGRAM_WORDS = """
    abstract access account adapter address application array async backup buffer builder cache callback check
    class client column config connection content context controller count create data database default delete
    document download element error event exception export factory field file filter format function get group
    handler header helper image import index input instance interface item job json key length library list load
    local manager max message method module name network null number object option output package parse password
    path pointer process project proxy public query queue read release request resource response result schema
    search server service session set size source status storage stream string system table test thread timeout
    token type update user utils value version view window worker write zone
""".split()
# Abbreviations that are common in paths, file names and package names.
SYSTEM_WORDS = """
    amd api arm bin cfg cli cpp cpu css csv db dev dist doc etc gcc git gnu html http img java jdk js jvm lib linux mac
    opt os pdf pkg png py sdk share sql src ssl std sys tmp txt usr utf var win www x xml
""".split()

_PLAIN_WORD = f"(?<!{TOKEN_CHARACTER})[A-Za-z][a-z]{{1,23}}(?!{TOKEN_CHARACTER})"
_WORDS_PER_NAME = 3
_VOWELS = "aeiouy"
_CONSONANTS = "bcdfghjklmnpqrstvwxz"


def _random_index(seed: Column, salt: str, n_choices: int) -> Column:
    return F.pmod(F.xxhash64(seed, F.lit(salt)), F.lit(n_choices)).cast("int")


def _random_choice(seed: Column, salt: str, choices: list[Column]) -> Column:
    return F.elt(_random_index(seed, salt, len(choices)) + 1, *choices)


def _make_identifier(words: Column) -> Column:
    """Join words using a common naming convention, sometimes appending a number, version, date or filler."""
    pascal_case = F.array_join(F.transform(words, lambda word: F.initcap(word)), "")
    styles = [
        *(F.array_join(words, separator) for separator in ("", "_", "-", "/")),
        *(F.upper(F.array_join(words, separator)) for separator in ("", "_")),
        pascal_case,
        F.overlay(pascal_case, words[0], 1),
    ]
    number = _random_index(words, "number", 100).cast("string")
    date = F.date_add(
        F.lit("2000-01-01").cast("date"), _random_index(words, "day", 11_000)
    ).cast("string")
    filler = F.repeat(
        _random_choice(words, "filler", [F.lit(character) for character in "xXA0-_"]), 8
    )
    suffixes = [
        number,
        F.concat(F.lit("_v"), number),
        F.concat(F.lit("-"), date),
        filler,
        *[F.lit("")] * 9,
    ]
    return F.concat(
        _random_choice(words, "style", styles),
        _random_choice(words, "ending", suffixes),
    )


def _make_path(words: Column) -> Column:
    """Build a synthetic path or package name from the words, abbreviations, version numbers and mixed separators."""

    def make_segment(word: Column, index: Column) -> Column:
        seed = F.struct(words, index)
        system_word = string_array(SYSTEM_WORDS)[
            _random_index(seed, "system", len(SYSTEM_WORDS))
        ]
        number = _random_choice(
            seed,
            "size",
            [
                _random_index(seed, "number", limit).cast("string")
                for limit in (10, 10, 100, 3000)
            ],
        )
        body = _random_choice(
            seed,
            "body",
            [
                word,
                word,
                F.left(word, F.lit(3)),
                system_word,
                system_word,
                F.concat(system_word, number),
            ],
        )
        separator = _random_choice(
            seed,
            "separator",
            [F.lit(sep) for sep in ("/", "/", "-", "-", "_", "", "++")],
        )
        version = F.when(
            _random_index(seed, "version", 5) == 0, F.concat(number, separator)
        )
        mixed_case = _random_choice(seed, "case", [F.upper(body), F.initcap(body)])
        style = _random_index(words, "case", 5)
        cased = (
            F.when(style == 0, F.upper(body))
            .when(style == 1, mixed_case)
            .otherwise(body)
        )
        return F.concat_ws("", cased, separator, version)

    return F.array_join(F.transform(F.concat(words, words), make_segment), "")


def _make_pseudowords(words: Column) -> Column:
    """Rotate vowels and consonants separately to produce pronounceable words outside the corpus language."""

    def rotate_letters(shift: int) -> Column:
        rotated = "".join(
            letters[shift % len(letters) :] + letters[: shift % len(letters)]
            for letters in (_VOWELS, _CONSONANTS)
        )
        return F.translate(F.array_join(words, ""), _VOWELS + _CONSONANTS, rotated)

    return _random_choice(
        words, "shift", [rotate_letters(shift) for shift in range(1, len(_CONSONANTS))]
    )


def _random_string(seed: Column) -> Column:
    """Hash the seed and encode the digest in an alphabet commonly used for keys and tokens."""
    digest = F.sha2(F.array_join(seed, " "), 384)
    base64 = F.base64(F.unhex(digest))
    alphanumeric = F.translate(base64, "+/", "")
    encodings = [
        digest,
        F.upper(digest),
        base64,
        F.translate(base64, "+/", "-_"),
        alphanumeric,
        F.lower(alphanumeric),
        F.upper(alphanumeric),
        F.translate(alphanumeric, "0123456789", ""),
    ]
    return F.substring(_random_choice(seed, "alphabet", encodings), 1, 24)


def generate_labelled_tokens(
    docs: DataFrame, *, max_documents: int = 300, n_program_names: int = 10_000
) -> DataFrame:
    """Generate a balanced dataset of identifiers and random strings, with columns `token` and `is_secret`.

    `n_program_names` identifiers are built from `PROGRAM_WORDS`. The rest use plain words from up to
    `max_documents` documents, sampled by a hash of `doc_id`, so that long corpus words are learned as non-secrets.
    Some identifiers take the form of paths with version numbers, and some are pseudowords.
    """
    sampled_ids = (
        docs.select("doc_id")
        .dropna()
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    texts = docs.select("doc_id", "text").join(
        F.broadcast(sampled_ids), "doc_id", "left_semi"
    )
    sample = texts.groupBy("doc_id").agg(F.max(sanitize_text("text")).alias("text"))

    def chunk_words(words: Column) -> Column:
        groups = F.transform(
            words, lambda _, i: F.slice(words, i * _WORDS_PER_NAME + 1, _WORDS_PER_NAME)
        )
        return F.filter(groups, lambda group: F.size(group) > 0)

    plain_words = F.transform(
        F.regexp_extract_all("text", F.lit(_PLAIN_WORD), 0), lambda word: F.lower(word)
    )
    corpus_groups = sample.select(
        F.explode(let(F.array_distinct(plain_words), chunk_words)).alias("words")
    )
    word_indices = (
        _random_index(F.col("id"), f"word {i}", len(PROGRAM_WORDS))
        for i in range(_WORDS_PER_NAME)
    )
    program_words = F.array(
        *(string_array(PROGRAM_WORDS)[index] for index in word_indices)
    )
    groups = corpus_groups.union(
        docs.sparkSession.range(n_program_names).select(program_words)
    )
    words = F.col("words")
    kind = _random_index(words, "kind", 10)
    non_secret = (
        F.when(kind < 7, _make_identifier(words))
        .when(kind < 9, _make_path(words))
        .otherwise(_make_pseudowords(words))
    )
    labelled_tokens = F.stack(
        F.lit(2), non_secret, F.lit(False), _random_string(words), F.lit(True)
    )
    return groups.select(labelled_tokens.alias("token", "is_secret"))
