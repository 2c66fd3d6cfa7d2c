from lakeline.sources.topic import connection_string, kafka_options, redacted


def test_options_and_redaction():
    # Made-up namespace and key for the test.
    conn = connection_string("ns.example.net", "reader", "secret-key")
    opts = kafka_options("ns.example.net", "sensors", conn)
    assert opts["kafka.bootstrap.servers"] == "ns.example.net:9093"
    assert opts["kafka.security.protocol"] == "SASL_SSL"
    assert opts["kafka.sasl.mechanism"] == "PLAIN"
    assert 'username="$ConnectionString"' in opts["kafka.sasl.jaas.config"]
    assert opts["kafka.request.timeout.ms"] == "60000"
    assert opts["kafka.session.timeout.ms"] == "30000"
    assert opts["failOnDataLoss"] == "false" and opts["startingOffsets"] == "earliest"
    assert opts["kafka.sasl.jaas.config"].startswith("org.apache.kafka.")
    assert "secret-key" not in str(redacted(opts))
