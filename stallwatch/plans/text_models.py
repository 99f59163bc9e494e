"""Model factories for the topic and keyword stages: pretrained models if configured, otherwise lookup tables."""

from functools import partial

from stallwatch.learning import pretrained, serving
from stallwatch.reviews.keywords import Extractor, vector_extractor
from stallwatch.reviews.topics import Scorer, lexicon_scorer
from stallwatch.reviews.vocabulary import Vocabulary
from stallwatch.settings import Settings
from stallwatch.sources.archive import Archive


def build_topic_scorer(archive: Archive, settings: Settings = Settings()) -> Scorer:
    """Build a zero-shot scorer if an entailment model is configured, otherwise one that sums topic lexicon weights."""
    if settings.models.entailment_model:
        return serving.make_model_scorer(
            partial(
                pretrained.onnx_entailment_classifier, settings.models.entailment_model
            )
        )
    return lexicon_scorer(archive.table("topic_lexicon"))


def build_keyword_extractor(
    archive: Archive, settings: Settings = Settings()
) -> Extractor:
    """Build an extractor from the configured encoder and lemmatiser, falling back to the vector and lemma tables."""
    stop_words = archive.table("stop_words")
    options = {
        "top_n": settings.reviews.keywords_per_review,
        "diversity": settings.reviews.keyword_diversity,
    }
    if settings.models.sentence_encoder:
        models = serving.KeywordModels(
            partial(pretrained.onnx_sentence_encoder, settings.models.sentence_encoder),
            partial(pretrained.spacy_lemmatiser, settings.models.lemmatiser),
        )
        return serving.make_model_extractor(models, stop_words, **options)
    return vector_extractor(
        Vocabulary(
            archive.table("term_vectors"), stop_words, archive.table("lemma_forms")
        ),
        **options
    )
