"""Operations for preparing language-model training data: cleaning, deduplication, tokenisation, scoring and search."""
