"""Operations on text corpora for training language models: scoring, filtering,
deduplication, decontamination, token counts, packing and chat formatting."""
