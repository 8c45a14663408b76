"""Schemas for the service's two reports and the tables loaded from them."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from daybook.functions.forms import COUNT, RATING, TIME, TextFormat


@dataclass(frozen=True)
class Field:
    """A mapping from a source field to its column. Fields without a ``form`` remain strings."""

    name: str
    column: str
    form: TextFormat | None = None

    @property
    def data_type(self) -> DataType:
        return self.form.data_type if self.form else StringType()


@dataclass(frozen=True)
class Report:
    """A daily report definition: the ID used to request it and the fields of its records.

    Undeclared fields are dropped when a reply is parsed, unless ``keeps_other_fields`` is set.
    """

    report_id: int
    fields: tuple[Field, ...]
    keeps_other_fields: bool = False

    @property
    def field_names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    @property
    def converted_fields(self) -> list[Field]:
        """The fields that require type conversion and can fail format validation."""
        return [field for field in self.fields if field.form]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.column, field.data_type) for field in self.fields]
        )


# Sessions report fields, with their exact source names, in table column order.
SESSION_REPORT = Report(
    report_id=97,
    fields=(
        Field("Tipo de Atendimento", "tipo_de_atendimento"),
        Field("Canal", "canal"),
        Field("Protocolo", "protocolo"),
        Field("Fila", "fila"),
        Field("Nome Fila", "nome_fila"),
        Field("Filas", "filas"),
        Field("Total de Filas", "total_de_filas", COUNT),
        Field("Primeira mensagem do cliente", "primeira_mensagem_do_cliente", TIME),
        Field("Fim Atendimento", "fim_atendimento", TIME),
        Field("Tempo Atendimento", "tempo_atendimento"),
        Field("ID Contato", "id_contato"),
        Field("Origem", "origem"),
        Field("Entrada", "entrada"),
        Field("Primeiro agente", "primeiro_agente"),
        Field("Nome primeiro agente", "nome_primeiro_agente"),
        Field("Agentes", "agentes"),
        Field("Total Agentes", "total_agentes", COUNT),
        Field("Início do atendimento humano", "inicio_do_atendimento_humano", TIME),
        Field("Fim do atendimento humano", "fim_do_atendimento_humano", TIME),
        Field("Total de mensagens do cliente", "total_de_mensagens_do_cliente", COUNT),
        Field("Total de mensagens do agente", "total_de_mensagens_do_agente", COUNT),
        Field("Total de mensagens do bot", "total_de_mensagens_do_bot", COUNT),
        Field("Total de mensagens", "total_de_mensagens", COUNT),
        Field("Tempo no bot", "tempo_no_bot"),
        Field("Tempo Fila", "tempo_fila"),
        Field(
            "Tempo de resposta (primeiro agente)", "tempo_de_resposta_primeiro_agente"
        ),
        Field("Tempo atendimento humano", "tempo_atendimento_humano"),
        Field("Tabulação", "tabulacao"),
        Field("Substatus", "substatus"),
        Field("Nota", "nota", RATING),
    ),
)

# Person-events report fields, with their exact source names, in table column order.
EVENT_REPORT = Report(
    report_id=1,
    fields=(
        Field("Data/Hora", "data_hora", TIME),
        Field("Evento", "evento"),
        Field("Fila", "fila"),
        Field("Protocolo", "protocolo"),
        Field("Motivo", "motivo"),
        Field("Ramal", "ramal", COUNT),
        Field("Observação", "observacao"),
    ),
)

REPORTS = (SESSION_REPORT, EVENT_REPORT)

# Fields the loader adds to every event: the person it is listed under and the requested date.
PERSON_FIELD = "Pessoa"
REQUEST_DAY_FIELD = "Data_Consulta"

# The grain of the sessions table is one row per ticket and queue.
SESSION_KEY = ["protocolo", "fila"]
SESSION_SCHEMA = SESSION_REPORT.schema
SESSION_COLUMNS = SESSION_SCHEMA.fieldNames()

# Session duration columns, keyed by measure. The durations are stored as strings.
SESSION_DURATIONS = {
    "total": "tempo_atendimento",
    "bot": "tempo_no_bot",
    "wait": "tempo_fila",
    "response": "tempo_de_resposta_primeiro_agente",
    "handling": "tempo_atendimento_humano",
}

# Events have no primary key. A batch is all events returned by one user's request for one day.
EVENT_BATCH = ["user_id", "data_consulta"]
_EVENT_LINEAGE = [
    StructField("pessoa", StringType()),
    StructField("data_consulta", DateType()),
    StructField("user_id", LongType()),
]
EVENT_SCHEMA = StructType([*EVENT_REPORT.schema, *_EVENT_LINEAGE])
EVENT_COLUMNS = EVENT_SCHEMA.fieldNames()

# Flattened events before type conversion, with all report fields as strings.
INTAKE_SCHEMA = StructType(
    [
        *(StructField(column, StringType()) for column in EVENT_REPORT.columns),
        *_EVENT_LINEAGE,
    ]
)

USER_SCHEMA = StructType(
    [StructField("user_id", LongType()), StructField("site_name", StringType())]
)

# One row per request attempt, with its raw reply. Later runs refetch the same query date.
REQUEST_KEY = ["user_id", "report_id", "query_date"]
REPLY_ORDER = ["fetched_at", "payload_id"]
REPLY_SCHEMA = StructType(
    [
        StructField("payload_id", LongType()),
        StructField("user_id", LongType()),
        StructField("report_id", IntegerType()),
        StructField("query_date", DateType()),
        StructField("fetched_at", TimestampNTZType()),
        StructField("http_status", IntegerType()),
        StructField("body", StringType()),
        StructField("error", StringType()),
    ]
)
