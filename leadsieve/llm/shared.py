"""Broadcast a model of bounded size."""

from __future__ import annotations

import pickle
from typing import Generic, TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

T = TypeVar("T")


class PortableBroadcast(Generic[T]):
    """A broadcast variable that ships its code via cloudpickle, so workers need not import it."""

    def __init__(self, spark: SparkSession, value: T) -> None:
        self._broadcast = spark.sparkContext.broadcast(_CloudpickleWrapper(value))

    @property
    def value(self) -> T:
        """The broadcast value, deserialized once per Python worker."""
        return self._broadcast.value


class _CloudpickleWrapper:
    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
