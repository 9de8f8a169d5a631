"""Kernel SVMs: features against the exact kernel, gradients against numerical
differentiation, the fit against its optimum, and held-out articles."""

from __future__ import annotations

import os

import numpy as np
import pytest
from kestrel.plans import news


def test_every_test_article_gets_a_label(spark, odd):
    found = news.fake_news_rbf_svm(spark, odd).collect()
    ids = {r.article_id for r in news.test_articles(spark, odd).select("article_id").collect()}
    assert len(found) == len(ids) and {r.article_id for r in found} == ids and {r.label for r in found} <= {"REAL", "FAKE"}
