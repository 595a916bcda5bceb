"""Extract the main text of web pages with a recurrent block classifier.

Each page is a sequence of leaf blocks, encoded as feature vectors of tag paths and hashed words. A
bidirectional LSTM classifies each block as content or boilerplate using the whole page as context
(Leonhardt, Anand and Khosla, "Boilerplate removal using a neural sequence labeling model", 2020).
"""

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length

from gapmart.llm.batches import lengths_to_offsets, iter_text_chunks
from gapmart.llm.html_blocks import featurize_blocks, extract_text_blocks
from gapmart.llm.lstm import BiLSTM, fit_network, predict_log_odds
from gapmart.llm.page_examples import generate_synthetic_pages, self_labelled
from gapmart.llm.rows import bounded_sample, map_texts

MAX_TRAINING_PAGES = 400
MAX_TRAINING_PAGE_BYTES = 200_000

_NUM_SYNTHETIC_PAGES = 2000


def train_block_classifier(
    pages_df: DataFrame,
    max_training_pages: int = MAX_TRAINING_PAGES,
    max_training_page_bytes: int = MAX_TRAINING_PAGE_BYTES,
) -> BiLSTM:
    """Train the block classifier on a sample of the crawl, selected by hashing `page_id`.

    The sample is capped by page count and page size; see `page_examples` for how labels are
    generated. If the crawl is empty, the classifier is trained on synthetic pages only.
    """
    sampled_ids_df = bounded_sample(
        pages_df.select("page_id"), "page_id", max_training_pages
    )
    sample_df = pages_df.select("page_id", "html").join(
        broadcast(sampled_ids_df), "page_id", "left_semi"
    )
    sample_df = sample_df.filter(octet_length("html") <= max_training_page_bytes)
    rows = sample_df.groupBy("page_id").agg(F.max("html")).collect()
    parsed_pages = [extract_text_blocks(page) for _, page in sorted(rows)]

    texts = [
        block.text for page in parsed_pages for block in page if block.link_share < 0.5
    ]
    examples = [
        *filter(None, map(self_labelled, parsed_pages)),
        *generate_synthetic_pages(texts, _NUM_SYNTHETIC_PAGES),
    ]
    training_pages, labels = zip(*examples)
    sequences = [featurize_blocks([page]) for page in training_pages]
    return fit_network(sequences, [np.array(page_labels) for page_labels in labels])


def extract_main_text(pages_df: DataFrame, classifier: BiLSTM) -> DataFrame:
    """Return `page_id`, `url`, the main `text`, `n_blocks` and `n_kept_blocks` for each page.

    `text` holds the content blocks in page order, one per line. Pages are parsed in full, even if
    long or malformed, in a single pass without a shuffle. Null pages and pages with no main content
    produce an empty string. Duplicate rows are preserved, and other columns are ignored.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, raw_pages in iter_text_chunks(batches, "html"):
            parsed_pages = [
                extract_text_blocks(raw_page.decode("utf-8-sig", "replace"))
                for raw_page in raw_pages
            ]
            offsets = lengths_to_offsets([len(blocks) for blocks in parsed_pages])
            content_masks = np.split(
                predict_log_odds(classifier, featurize_blocks(parsed_pages), offsets)
                > 0,
                offsets[1:-1],
            )
            content_lines = [
                [block.text for block in compress(*page)]
                for page in zip(parsed_pages, content_masks)
            ]
            yield pa.record_batch(
                {
                    "page_id": batch["page_id"],
                    "url": batch["url"],
                    "text": ["\n".join(lines) for lines in content_lines],
                    "n_blocks": np.diff(offsets),
                    "n_kept_blocks": [len(lines) for lines in content_lines],
                }
            )

    input_df = pages_df.select(
        col("page_id").cast("bigint"), col("url").cast("string"), "html"
    )
    schema = "page_id long, url string, text string, n_blocks long, n_kept_blocks long"
    return map_texts(input_df, extract_batches, schema)
