"""Finding licence notices with a paragraph classifier, in built-in functions only.

A multinomial logistic regression over word unigrams and bigrams gives each paragraph a licence
family or the class `unknown`. Unless it is unknown, it is compared with every family's templates.
The model is a literal in the plan, so a scan shuffles nothing and starts no Python worker.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.functions.columns import record
from orderlake.llm.license_texts import HARD_NEGATIVES, TEMPLATES
from orderlake.llm.rows import expand_struct
from orderlake.llm.samples import sample_rows
from orderlake.sources.literals import create_literal_df
from orderlake.sources.scratch import materialize

UNKNOWN = "unknown"

# A blank line, or a line break after the end of a sentence. Wrapped lines stay together.
PARAGRAPH_BREAK = r"\n(?:\s*\n|(?<=[.!?]\n)|(?<=[.!?]\r\n))"

MIN_SIMILARITY = 0.75

_VARIANTS_PER_TEMPLATE = 24
_WORD_DROPOUT_PERCENT = 8
_PARAGRAPHS_PER_DOCUMENT = 4
_HOLDOUT_INTERVAL = 4


@dataclass(frozen=True)
class LicenseModel:
    """Class 0 is `UNKNOWN`, and class i is the family at i - 1.

    `weights` has a list by class for each n-gram of the vocabulary, most frequent first.
    `templates` has the bigrams of each template of each family. `marks` has those of them that
    no other family and no near miss uses, or all of them for a template without such.
    """

    families: list[str]
    templates: list[list[list[str]]]
    marks: list[list[list[str]]]
    weights: dict[str, list[float]]
    intercepts: list[float]

    def known_ngrams(self, words: Column) -> Column:
        """The distinct n-grams of `words` that the vocabulary has."""
        ngrams = F.concat(words, _bigrams(words))
        return F.array_distinct(
            F.filter(ngrams, lambda ngram: ngram.isin(list(self.weights)))
        )

    def logits(self, ngrams: Column) -> Column:
        weights = _nested_literal(self.weights, "map<string, array<double>>")
        return F.aggregate(
            ngrams,
            _nested_literal(self.intercepts, "array<double>"),
            lambda sums, ngram: F.zip_with(
                sums, weights[ngram], lambda old, new: old + new
            ),
        )

    def similarity(self, ngrams: Column, family: Column) -> Column:
        """The greatest share of a template's bigrams that `ngrams` has, for a family's number."""
        templates = _nested_literal(self.templates, "array<array<array<string>>>")
        return _max_containment(ngrams, F.element_at(templates, family))

    def confirmed(
        self, ngrams: Column, likeliest: Column, min_similarity: float
    ) -> Column:
        """The numbers of the families with a template of which `ngrams` has `min_similarity`.

        Families share most of their wording, so all but the `likeliest` need as great a share of
        the template's marks too. A match that lies within a longer one gives way to it.
        """
        entries = [
            {"family": family, "bigrams": bigrams, "marks": marks}
            for family, wordings in enumerate(zip(self.templates, self.marks), 1)
            for bigrams, marks in zip(*wordings)
        ]
        entry = "struct<family int, bigrams array<string>, marks array<string>>"

        def is_met(template: Column) -> Column:
            is_named = _bigram_containment(ngrams, template["marks"]) >= min_similarity
            is_alike = (
                _bigram_containment(ngrams, template["bigrams"]) >= min_similarity
            )
            return ((template["family"] == likeliest) | is_named) & is_alike

        def match(template: Column) -> Column:
            found = F.array_intersect(template["bigrams"], ngrams)
            return record(family=template["family"], found=found)

        def is_within(inner: Column, outer: Column) -> Column:
            return (F.size(inner) < F.size(outer)) & (
                F.size(F.array_except(inner, outer)) == 0
            )

        def longest(matches: Column) -> Column:
            def stands(one: Column) -> Column:
                return ~F.exists(
                    matches, lambda other: is_within(one["found"], other["found"])
                )

            return F.filter(matches, stands)["family"]

        met = F.filter(_nested_literal(entries, f"array<{entry}>"), is_met)
        return _let(F.transform(met, match), longest)


def fit_license_model(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    near_misses: Sequence[str] = HARD_NEGATIVES,
    max_documents: int = 400,
) -> LicenseModel:
    """Learn the families from `templates`, and `unknown` from `near_misses` and from `docs`.

    Each wording is varied by dropping words and by setting it in prose. The prose is four
    paragraphs each of at most `max_documents` documents, without those that resemble a template;
    `docs` may be empty. A quarter of the examples is held back to calibrate the probabilities.
    """
    families = sorted(templates)
    wordings = [(0, text) for text in near_misses] + [
        (label, text)
        for label, family in enumerate(families, 1)
        for text in templates[family]
    ]
    schema = StructType().add("label", "integer").add("text", "string")
    seeds = create_literal_df(docs.sparkSession, wordings, schema)
    seeds = seeds.select("label", _tokenize(F.col("text")).alias("words"))
    parsed = seeds.withColumn(
        "bigrams", F.array_distinct(_bigrams(F.col("words")))
    ).collect()
    if not all(row.bigrams for row in parsed if row.label):
        raise ValueError("a template needs at least two words")

    def marks(template: Row) -> list[str]:
        foreign = {
            pair
            for row in parsed
            if row.label != template.label
            for pair in row.bigrams
        }
        return [
            pair for pair in template.bigrams if pair not in foreign
        ] or template.bigrams

    by_family = [
        [row for row in parsed if row.label == 1 + n] for n in range(len(families))
    ]
    blank = LicenseModel(
        families,
        [[row.bigrams for row in family] for family in by_family],
        [[marks(row) for row in family] for family in by_family],
        {ngram: [] for row in parsed for ngram in row.words + row.bigrams},
        [],
    )
    examples = materialize(
        _build_training_examples(
            seeds, _sample_negative_paragraphs(docs, blank, max_documents), blank
        )
    )
    fitted = _fit_logistic_regression(examples.where(~F.col("held_back")), blank)
    return _calibrate(fitted, examples.where("held_back"))


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    max_unknown: float = 0.5,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Classify every paragraph of every `text`, and add three columns.

    - `findings`: for each paragraph whose probability of `unknown` is below `max_unknown`, its
      likeliest family and every other confirmed one, in order of paragraph and name. Each has the
      `paragraph` number from 0, the `family` and its `probability`, template `similarity`, and
      whether it is `confirmed`, as `LicenseModel.confirmed` decides with `min_similarity`.
    - `licenses`: the confirmed families, sorted.
    - `license`: the most probable confirmed family, or `unknown`.

    A tie goes to the earlier paragraph, and within one to the first family by name. A null or empty
    text has no findings. Each row is scanned on its own, so repeated rows agree and no rows give no
    rows.
    """

    def weigh(ngrams: Column, number: Column) -> Column:
        return record(
            paragraph=number, ngrams=ngrams, chances=_softmax(model.logits(ngrams))
        )

    def judge(paragraph: Column) -> Column:
        ngrams = paragraph["ngrams"]
        chances = F.slice(paragraph["chances"], 2, len(model.families))
        likeliest = F.array_position(chances, F.array_max(chances)).cast("int")

        def report(confirmed: Column) -> Column:
            return F.transform(
                F.sort_array(F.array_union(confirmed, F.array(likeliest))),
                lambda family: record(
                    paragraph=paragraph["paragraph"],
                    family=F.element_at(
                        _nested_literal(model.families, "array<string>"), family
                    ),
                    probability=F.element_at(chances, family),
                    similarity=model.similarity(ngrams, family),
                    confirmed=F.array_contains(confirmed, family),
                ),
            )

        return _let(model.confirmed(ngrams, likeliest, min_similarity), report)

    def rank(finding: Column, place: Column) -> Column:
        return record(
            probability=finding["probability"], early=-place, name=finding["family"]
        )

    def summarise(findings: Column) -> Column:
        confirmed = F.filter(findings, lambda finding: finding["confirmed"])
        return record(
            findings=findings,
            licenses=F.array_sort(F.array_distinct(confirmed["family"])),
            license=F.coalesce(
                F.array_max(F.transform(confirmed, rank))["name"], F.lit(UNKNOWN)
            ),
        )

    paragraphs = F.transform(
        F.split(F.coalesce("text", F.lit("")), PARAGRAPH_BREAK), _tokenize
    )
    weighed = F.transform(
        F.transform(paragraphs, lambda words: model.known_ngrams(words)), weigh
    )
    likely = F.filter(weighed, lambda paragraph: paragraph["chances"][0] < max_unknown)
    return expand_struct(docs, _let(F.flatten(F.transform(likely, judge)), summarise))


def _nested_literal(value: list | dict, data_type: str) -> Column:
    """A nested constant. It is parsed once, when the plan is optimised."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)`, with `value` computed once however often `body` uses it."""
    return F.transform(F.array(value), body)[0]


def _tokenize(paragraph: Column) -> Column:
    return F.regexp_extract_all(F.lower(paragraph), F.lit(r"[\p{L}\p{N}]+"), 0)


def _bigrams(words: Column) -> Column:
    following = F.slice(words, 2, F.size(words))
    return F.transform(
        following, lambda word, n: F.concat_ws(" ", F.get(words, n), word)
    )


def _bigram_containment(ngrams: Column, bigrams: Column) -> Column:
    return F.size(F.array_intersect(bigrams, ngrams)) / F.size(bigrams)


def _max_containment(ngrams: Column, templates: Column) -> Column:
    return F.array_max(
        F.transform(templates, lambda bigrams: _bigram_containment(ngrams, bigrams))
    )


def _softmax(logits: Column) -> Column:
    def powers(values: Column) -> Column:
        return _let(
            F.array_max(values),
            lambda top: F.transform(values, lambda x: F.exp(x - top)),
        )

    def shares(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda so_far, value: so_far + value)
        return _let(
            total, lambda whole: F.transform(values, lambda value: value / whole)
        )

    return _let(_let(logits, powers), shares)


def _sample_negative_paragraphs(
    docs: DataFrame, model: LicenseModel, max_documents: int
) -> list[list[str]]:
    """The known n-grams of some paragraphs that are no notices. The vocabulary bounds each list."""
    sample = sample_rows(docs.select("doc_id", "text"), "doc_id", max_documents)
    drawn = F.transform(
        F.split("text", PARAGRAPH_BREAK),
        lambda text: record(draw=F.xxhash64(text), text=text),
    )
    chosen = F.slice(F.sort_array(drawn), 1, _PARAGRAPHS_PER_DOCUMENT)["text"]
    ngrams = F.transform(
        F.transform(chosen, _tokenize), lambda words: model.known_ngrams(words)
    )
    templates = F.flatten(
        _nested_literal(model.templates, "array<array<array<string>>>")
    )
    paragraphs = sample.select(F.explode_outer(ngrams).alias("ngrams"))
    plain = paragraphs.where(
        _max_containment(F.col("ngrams"), templates).between(0, 0.5)
    )
    return sorted(row.ngrams for row in plain.collect())


def _build_training_examples(
    seeds: DataFrame, prose: list[list[str]], model: LicenseModel
) -> DataFrame:
    """Rows of `label`, `ngrams` and `held_back`."""

    def chance(*more: Column) -> Column:
        return F.pmod(F.xxhash64("words", "variant", *more), 100)

    backgrounds = _nested_literal([[], *prose], "array<array<string>>")
    variants = seeds.withColumn(
        "variant", F.explode(F.sequence(F.lit(0), F.lit(_VARIANTS_PER_TEMPLATE - 1)))
    )
    thinned = F.filter("words", lambda _, place: chance(place) >= _WORD_DROPOUT_PERCENT)
    pick = F.pmod(F.xxhash64("variant", "words"), len(prose) + 1).cast("int")
    setting = F.get(backgrounds, F.when(chance() < 50, pick).otherwise(0))
    varied = variants.select(
        "label",
        F.array_union(_let(thinned, lambda words: model.known_ngrams(words)), setting),
        "variant",
    )
    plain = (
        seeds.limit(1).select(F.posexplode(backgrounds)).select(F.lit(0), "col", "pos")
    )
    examples = varied.union(plain).toDF("label", "ngrams", "number").coalesce(1)
    held_back = F.col("number") % _HOLDOUT_INTERVAL == _HOLDOUT_INTERVAL - 1
    return examples.select("label", "ngrams", held_back.alias("held_back"))


def _fit_logistic_regression(examples: DataFrame, blank: LicenseModel) -> LicenseModel:
    uses = dict(examples.select(F.explode("ngrams")).groupBy("col").count().collect())
    vocabulary = sorted(blank.weights, key=lambda ngram: (-uses.get(ngram, 0), ngram))
    counter = CountVectorizerModel.from_vocabulary(vocabulary, "ngrams", "features")
    fitted = LogisticRegression(
        family="multinomial",
        regParam=2e-4,
        elasticNetParam=0.2,
        standardization=False,
        maxIter=40,
    ).fit(counter.transform(examples))
    weights = dict(zip(vocabulary, fitted.coefficientMatrix.toArray().T.tolist()))
    return replace(
        blank, weights=weights, intercepts=fitted.interceptVector.toArray().tolist()
    )


def _calibrate(model: LicenseModel, held_back: DataFrame) -> LicenseModel:
    """Apply the temperature, and the shift of the `unknown` logit, with the least log loss."""
    grid = [
        {"temperature": 2 ** (step / 4), "shift": half / 2}
        for step in range(-4, 5)
        for half in range(-4, 5)
    ]
    trials = held_back.select(
        "label", model.logits(F.col("ngrams")).alias("logits")
    ).select(
        "*",
        F.inline(
            _nested_literal(grid, "array<struct<temperature double, shift double>>")
        ),
    )
    adjusted = F.transform(
        "logits",
        lambda logit, n: logit / F.col("temperature")
        + F.when(n == 0, F.col("shift")).otherwise(0),
    )
    loss = -F.log(F.get(_softmax(adjusted), F.col("label")) + 1e-12)
    losses = (
        trials.groupBy("temperature", "shift").agg(F.sum(loss).alias("loss")).collect()
    )
    _, temperature, shift = min(
        (row.loss, row.temperature, row.shift) for row in losses
    )

    def cooled(logits: list[float]) -> list[float]:
        return [round(logit / temperature, 6) for logit in logits]

    unknown, *others = cooled(model.intercepts)
    weights = {ngram: cooled(by_class) for ngram, by_class in model.weights.items()}
    return replace(model, weights=weights, intercepts=[unknown + shift, *others])
