"""Operations for preparing text corpora at training scale, one module each."""
