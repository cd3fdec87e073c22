"""Preparation of text corpora for language-model training: tokenizing, chat
formatting, de-duplication, decontamination, extraction and filtering."""
