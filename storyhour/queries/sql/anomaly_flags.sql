SELECT * EXCLUDE (notes), notes
FROM ($detect_spikes UNION ALL BY NAME $detect_silence UNION ALL BY NAME $detect_concentration)
