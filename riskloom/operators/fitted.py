"""Base class for transformers that apply state fitted on training data."""

from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable


class FittedTransformer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """An MLlib transformer whose fitted state consists of a few values per column.

    Transformers can be chained and saved as a ``PipelineModel``. Each is a simple projection that processes rows
    independently, so it behaves the same on training, test and streaming data.
    """

    state = Param(
        Params._dummy(), "state", "what was learned, in a form that JSON can hold"
    )

    def __init__(self, fitted_state: dict | list | None = None):
        super().__init__()
        self._set(state=fitted_state)

    @property
    def learned(self) -> dict | list:
        """The fitted state, in the format documented by each subclass."""
        return self.getOrDefault(self.state)
